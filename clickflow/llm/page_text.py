"""The main text of web pages, by a recurrent labeller of their blocks.

A page becomes the sequence of its text blocks.  Each is described by hashed vectors of
its tag path (tag names, classes and ids from the root down) and of its words, and a
bidirectional LSTM, written in numpy, labels every block with the whole page as context.
The labeller is trained on pages generated here, whose layouts vary and whose main text
is known.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickflow.llm.batches import add_text_columns, text_slices

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript".split())
# An opening tag ends an open element of the same kind, up to the nearest of the listed containers.
CLOSES_ITSELF = {"p": "", "li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
PATH_SIZE, WORD_SIZE, STATISTICS = 256, 16, 4
HIDDEN_UNITS = 16
PAGES_AT_ONCE = 128
BLOCKS_AT_ONCE = 20_000  # pages labelled together are padded to the longest, and hold no more than this (or are one page)
CHARS_AT_ONCE = 500_000  # a block takes about a kilobyte while it is labelled, however short it is
REMEMBERED_CHARS = 500  # longer attributes are read each time, which bounds the memory of the cache

_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_TAG_END = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")


def _tag_vector(tag: str, attributes: str) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    words = [f"<{tag}>"]
    for match in _ATTRIBUTE.finditer(attributes):
        words += re.findall(r"[a-z]+", (match[1] or match[2] or match[3] or "").lower())
    for word in words:
        h = zlib.crc32(word.encode("utf-8", "replace"))
        vector[h % PATH_SIZE] += 1.0 if h & 0x10000 else -1.0
    return vector


_remembered_tag_vector = functools.lru_cache(maxsize=10_000)(_tag_vector)


def blocks(page: str) -> list[tuple[str, np.ndarray]]:
    """Text blocks of a page in order, each with its feature vector.

    Tags may be unclosed, stray or cut off.  Inline tags and line breaks don't end a block.
    """
    texts: list[str] = []
    paths: list[np.ndarray] = []
    numbers: list[tuple[float, ...]] = []
    hashes: list[int] = []  # of the distinct words of all blocks
    counts: list[int] = []  # of them in each block
    path: list[tuple[str, np.ndarray]] = [("", np.zeros(PATH_SIZE, np.float32))]
    pieces: list[str] = []
    linked = [0, 0]  # characters in links and in all

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            distinct = set(text.lower().split())
            hashes.extend(map(zlib.crc32, map(str.encode, distinct)))
            counts.append(len(distinct))
            texts.append(text)
            paths.append(path[-1][1])
            n = len(text)
            numbers.append((n, linked[0] / max(linked[1], 1), sum(map(text.count, ".,;:!?")) / n * 10, 1.0))
        pieces.clear()
        linked[:] = 0, 0

    def pop_to(tag: str, containers: str) -> None:
        for i in range(len(path) - 1, 0, -1):
            if path[i][0] == tag:
                del path[i:]
                return
            if path[i][0] in containers.split():
                return

    at, links = 0, 0
    while at < len(page):
        tag_at = page.find("<", at)
        if tag_at < 0:
            tag_at = len(page)
        if tag_at > at:
            text = page[at:tag_at]
            pieces.append(text)
            linked[0] += len(text) * (links > 0)
            linked[1] += len(text)
        if tag_at == len(page):
            break
        if page.startswith("<!--", tag_at):
            end = page.find("-->", tag_at + 4)
            at = len(page) if end < 0 else end + 3
            continue
        name = _NAME.match(page, tag_at)
        if not name:
            if page.startswith(("<!", "<?", "</"), tag_at):
                end = page.find(">", tag_at)
                at = len(page) if end < 0 else end + 1
            else:  # a lone angle bracket is text
                pieces.append("<")
                at = tag_at + 1
            continue
        whole = _TAG_END.match(page, name.end())
        at = whole.end() if whole else (page.find(">", name.end()) + 1 or len(page))
        tag, closing = name[1].lower(), page[tag_at + 1] == "/"
        if tag in HIDDEN and not closing:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = len(page) if not end else (page.find(">", end.end()) + 1 or len(page))
            pieces.append(" ")
            continue
        if tag in INLINE:
            if tag == "a":
                links = max(0, links + (-1 if closing else 1))
            if tag == "br":
                pieces.append(" ")
            continue
        end_block()
        links = 0
        if closing:
            pop_to(tag, "")
            continue
        if tag in ENDS_PARAGRAPH and any(p[0] == "p" for p in path[-3:]):
            pop_to("p", "")
        if tag in CLOSES_ITSELF and tag != "p":
            pop_to(tag, CLOSES_ITSELF[tag])
        if tag not in VOID:
            attributes = page[name.end() : at]
            vector = _remembered_tag_vector if len(attributes) <= REMEMBERED_CHARS else _tag_vector
            path.append((tag, 0.9 * path[-1][1] + vector(tag, attributes)))
    end_block()
    if not texts:
        return []
    statistics = np.array(numbers)
    statistics[:, 0] = np.log1p(statistics[:, 0]) / 6
    word = np.array(hashes, np.uint32)
    place = np.repeat(np.arange(len(texts)), counts) * WORD_SIZE + word % WORD_SIZE
    words = np.bincount(place, weights=np.where(word & 0x10000, 1.0, -1.0), minlength=len(texts) * WORD_SIZE)
    words = words.reshape(-1, WORD_SIZE) / (2 * np.maximum(counts, 8))[:, None]
    return list(zip(texts, np.concatenate([np.stack(paths), words, statistics], axis=1, dtype=np.float32)))


@dataclass(frozen=True)
class Labeller:
    """Weights of the two LSTM directions and of the output layer."""

    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray


def _lstm(x: np.ndarray, w: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states for inputs (step, page, feature); with `keep`, also what training needs."""
    units = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], units), np.float32)
    own = x @ w[: x.shape[2]]
    states, kept = np.empty((*x.shape[:2], units), np.float32), []
    for t in range(len(x)):
        gates = own[t] + h @ w[x.shape[2] :]
        rates = 1 / (1 + np.exp(-np.clip(gates[:, : 3 * units], -30, 30)))
        i, f, o = rates[:, :units], rates[:, units : 2 * units], rates[:, 2 * units :]
        g = np.tanh(gates[:, 3 * units :])
        before, h_before = c, h
        c = f * c + i * g
        tanh_c = np.tanh(c)
        h = states[t] = o * tanh_c
        if keep:
            kept.append((i, f, o, g, before, tanh_c, h_before))
    return states, kept


def _lstm_gradient(x: np.ndarray, w: np.ndarray, kept: list, d_states: np.ndarray) -> np.ndarray:
    features = x.shape[2]
    gradient = np.zeros_like(w)
    d_h = d_c = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, before, tanh_c, h_before = kept[t]
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * o * (1 - tanh_c**2)
        d_gates = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
        gradient[:features] += x[t].T @ d_gates
        gradient[features:] += h_before.T @ d_gates
        d_h, d_c = d_gates @ w[features:].T, d_c * f
    return gradient


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Padded features (step, page, feature), steps in reverse for each page, and a mask."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
    steps = np.arange(len(x))[:, None]
    mask = steps < lengths
    return x, np.where(mask, lengths - 1 - steps, steps), mask


def label(model: Labeller, pages: list[np.ndarray]) -> list[np.ndarray]:
    """For every block of every page, the chance that it belongs to the main text."""
    out: list[np.ndarray] = [np.zeros(0)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
    while order:
        # The longest left come first, so their length bounds how many pages go together.
        together = min(PAGES_AT_ONCE, max(1, BLOCKS_AT_ONCE // len(pages[order[-1]])))
        order, chosen = order[:-together], order[-together:]
        x, back, _ = _batch([pages[i] for i in chosen])
        column = np.arange(len(chosen))
        states = np.concatenate([_lstm(x, model.forward)[0], _lstm(x[back, column], model.backward)[0][back, column]], axis=2)
        chance = 1 / (1 + np.exp(-np.clip(states @ model.out[:-1] + model.out[-1], -30, 30)))
        for k, i in enumerate(chosen):
            out[i] = chance[: len(pages[i]), k]
    return out


# Words that layouts use for parts of a page; the generator combines them.
MAIN = ["<article>", "<main>", '<article class="post">', '<div class="content">', '<div class="entry-content">', '<div id="article-body">', '<div class="post-body">', '<section class="story">', '<main><article>']
ASIDE = [
    "<nav>", "<header>", "<footer>", "<aside>", "<form>", '<div class="ad">', '<div class="advert">', '<div class="ads banner">', '<div class="sponsored promo">',
    '<div class="sidebar">', '<aside class="sidebar">', '<div id="sidebar">', '<div class="menu">', '<ul class="menu">', '<div class="cookie-notice">', '<div id="cookie-banner">',
    '<div class="notice">', '<div class="consent">', '<div class="comments">', '<section id="comments">', '<div class="comment">', '<ol class="comment-list">', '<section class="comments">',
    '<div class="related">', '<div class="share social">', '<div class="newsletter">', '<form class="subscribe">', '<div class="breadcrumb">', '<div class="footer">', '<div class="header">',
    '<div class="popup">', '<div class="login">', '<div role="navigation">', '<div class="widget">', '<div class="disclaimer">', '<div class="copyright">',
]


def made_up_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A generated page for training, and for each of its blocks whether it is main text."""
    labels: list[bool] = []

    def words(n: int) -> str:
        return " ".join("".join(rng.choice("aeiounrstlémdük") for _ in range(rng.randint(1, 9))) for _ in range(n)).capitalize() + rng.choice([".", ".", "", "!"])

    def block(tag: str, main: bool, n: int) -> str:
        labels.append(main)
        text = words(n)
        style = rng.random()
        if style < 0.15:
            text = f"<b>{text}<br>"
        elif style < 0.3:
            text = f'<a href="/x">{text}</a>' if not main or n < 6 else f'{text} <a href="/x">{words(2)}</a> {words(3)}'
        closed = tag not in ("p", "li") or rng.random() < 0.9
        return f"<{tag}>{text}" + f"</{tag}>" * closed

    def closing(opening: str) -> str:
        return "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", opening)))

    def other() -> str:
        opening = rng.choice(ASIDE)
        n = rng.randint(1, 6)
        if rng.random() < 0.4:
            inner = "<ul>" + "".join(block("li", False, rng.randint(1, 4)) for _ in range(n)) + "</ul>"
        elif rng.random() < 0.5:
            labels.append(False)
            inner = words(rng.randint(1, 25))
        else:
            inner = "".join(block(rng.choice(["p", "div", "h3", "p"]), False, rng.randint(1, 40)) for _ in range(n))
        return opening + inner + closing(opening)

    def main() -> str:
        opening = rng.choice(MAIN)
        inner = block("h1", True, rng.randint(1, 12)) if rng.random() < 0.8 else ""
        for _ in range(rng.randint(1, 14)):
            kind = rng.random()
            if kind < 0.1:
                inner += "<ul>" + "".join(block("li", True, rng.randint(1, 12)) for _ in range(rng.randint(1, 4))) + "</ul>"
            elif kind < 0.18:
                inner += other()
            else:
                inner += block(rng.choice(["p", "p", "p", "p", "p", "h2", "blockquote", "pre"]), True, rng.choice([1, 3, 8, 20, 60]))
        return opening + inner + closing(opening)

    labels.append(False)
    page = f"<html><head><title>{words(5)}</title></head><body>"
    wrapper = rng.choice(["", "<div>", '<div class="wrapper">', '<div id="page">'])
    page += wrapper + "".join(other() for _ in range(rng.randint(0, 4)))
    page += main()
    page += "".join(other() for _ in range(rng.randint(0, 4))) + closing(wrapper) + "</body></html>"
    return page, labels


@functools.lru_cache(maxsize=1)
def trained_labeller(steps: int = 350, pages: int = 2000) -> Labeller:
    """Train on generated pages; the same weights come out every time."""
    rng, random_state = random.Random(7), np.random.default_rng(7)
    examples = []
    while len(examples) < pages:
        page, labels = made_up_page(rng)
        features = [f for _, f in blocks(page)]
        if len(features) == len(labels):
            examples.append((np.stack(features), np.array(labels, np.float32)))
    size = PATH_SIZE + WORD_SIZE + STATISTICS
    shapes = [(size + HIDDEN_UNITS, 4 * HIDDEN_UNITS)] * 2 + [(2 * HIDDEN_UNITS + 1,)]
    weights = [(random_state.normal(size=s) * 0.15).astype(np.float32) for s in shapes]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = [examples[i] for i in random_state.integers(len(examples), size=48)]
        x, back, mask = _batch([c[0] for c in chosen])
        y = np.zeros(mask.shape, np.float32)
        for k, (_, labels) in enumerate(chosen):
            y[: len(labels), k] = labels
        column = np.arange(len(chosen))
        ahead, kept_ahead = _lstm(x, weights[0], keep=True)
        reverse = x[back, column]
        behind, kept_behind = _lstm(reverse, weights[1], keep=True)
        states = np.concatenate([ahead, behind[back, column]], axis=2)
        error = (1 / (1 + np.exp(-(states @ weights[2][:-1] + weights[2][-1]))) - y) * mask / mask.sum()
        d_states = error[:, :, None] * weights[2][:-1]
        gradients = [
            _lstm_gradient(x, weights[0], kept_ahead, d_states[:, :, :HIDDEN_UNITS]),
            _lstm_gradient(reverse, weights[1], kept_behind, d_states[back, column][:, :, HIDDEN_UNITS:]),
            np.r_[np.einsum("tb,tbh->h", error, states), error.sum()].astype(np.float32),
        ]
        for k, gradient in enumerate(gradients):  # Adam
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.99 * second[k] + 0.01 * gradient**2
            rate = 0.02 * (1 - step / (steps + 1)) + 0.001
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return Labeller(*(w.astype(np.float32) for w in weights))


def main_texts(model: Labeller, pages: list[str]) -> list[str]:
    split = [blocks(p) for p in pages]
    chances = label(model, [np.stack([f for _, f in s]) if s else np.zeros((0, 0)) for s in split])
    return ["\n".join(text for (text, _), c in zip(s, chance) if c >= 0.5) for s, chance in zip(split, chances)]


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the html by `text_col`, the page's main text with one line for each block.

    Character references are decoded and white space inside a block is one space.  Pages
    without main text, null and empty ones give an empty string.  Repeated rows stay; other
    columns pass through, but for one with the new column's name.
    """
    model = trained_labeller()

    def compute(texts: list[str]) -> list[pa.Array]:
        slices = text_slices(texts, CHARS_AT_ONCE)
        return [pa.array([text for start, end in slices for text in main_texts(model, texts[start:end])], pa.string())]

    return add_text_columns(pages, html_col, [T.StructField(text_col, T.StringType())], compute, keep_text=False)
