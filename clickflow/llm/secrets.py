"""Secrets in text: fixed forms, and further keys that a small neural network recognises.

Values assigned to words like `password` or `token`, access key ids and long hexadecimal
strings are always reported.  Other strings that could be keys are judged by a character
convolutional network, written in numpy, that reads the string and the text around it.
It is trained on labelled findings generated here; its score is calibrated on findings it
has not seen, and the threshold is the highest that keeps the wanted recall on them.
"""

from __future__ import annotations

import functools
import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.batches import add_text_columns

KINDS = ("assign", "access", "hex")
LEARNED = "key"  # the kind of findings that only the network reports
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# The name of a digest's algorithm belongs to the text before it.
_CANDIDATE = re.compile(r"(?:sha(?:1|256|384|512)-)?([A-Za-z0-9+/_=-]{16,})")
RECALL = 0.98

BEFORE, INSIDE, AFTER = 20, 44, 12
WIDTH = BEFORE + INSIDE + AFTER
EMBEDDED, FILTERS, REACH = 8, 24, 5
# Where the convolution starts for the text before a string, the string and the text after it.
REGIONS = (slice(0, BEFORE - 1), slice(BEFORE, BEFORE + INSIDE), slice(BEFORE + INSIDE, WIDTH - REACH + 1))
_OTHER, _PADDING = 95, 96
SPAN = T.StructType(
    [T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("chance", T.DoubleType())]
)


def known_findings(text: str) -> list[tuple[int, int, str]]:
    """Leftmost matches of the fixed forms by start, then kind; start and end in code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def other_candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Strings of at least 16 key characters with a digit and a letter that touch no known finding."""
    out, k, reached = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        while k < len(known) and known[k][0] < m.end():
            reached = max(reached, known[k][1])
            k += 1
        if reached <= m.start() and any(c.isdigit() for c in m[1]) and any(c.isalpha() for c in m[1]):
            out.append(m.span(1))
    return out


def parts(start: int, end: int) -> list[tuple[int, int]]:
    """A span cut into parts that fit a window; each overlaps the next by half at least."""
    last = end - INSIDE
    return [(at, at + INSIDE) for at in range(start, last, INSIDE // 2)] + [(max(start, last), end)]


def windows(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Character codes of each part of each span, between the text before and after the whole span."""
    cut = [(start, end, *part) for start, end in spans for part in parts(start, end)]
    rows = np.full((len(cut), WIDTH), _PADDING, np.uint8)
    for row, (start, end, first, last) in zip(rows, cut):
        for at, piece in ((BEFORE - min(start, BEFORE), text[max(0, start - BEFORE) : start]), (BEFORE, text[first:last]), (BEFORE + INSIDE, text[end : end + AFTER])):
            row[at : at + len(piece)] = [ord(c) - 32 if " " <= c <= "~" else _OTHER for c in piece]
    return rows


@dataclass(frozen=True)
class KeyNetwork:
    """An embedding, one convolution pooled apart over the string and what is before and after it, and an output layer."""

    embedding: np.ndarray
    convolution: np.ndarray
    out: np.ndarray
    scale: tuple[float, float]
    threshold: float

    def chance(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated chance of being a secret for rows of `windows`."""
        if not len(codes):
            return np.zeros(0)
        margin = np.concatenate([_forward(self.embedding, self.convolution, self.out, codes[i : i + 512])[0] for i in range(0, len(codes), 512)])
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * margin + self.scale[1], -30, 30)))


def _forward(embedding: np.ndarray, convolution: np.ndarray, out: np.ndarray, codes: np.ndarray) -> tuple:
    steps = WIDTH - REACH + 1
    embedded = embedding[codes]
    patches = np.concatenate([embedded[:, k : k + steps] for k in range(REACH)], axis=2)
    active = np.maximum(patches @ convolution[:-1] + convolution[-1], 0)
    inside = active[:, BEFORE : BEFORE + INSIDE]
    pooled = np.concatenate([inside.mean(axis=1), *(active[:, region].max(axis=1) for region in REGIONS)], axis=1)
    return pooled @ out[:-1] + out[-1], pooled, active, patches


def made_up_finding(rng: random.Random) -> tuple[str, int, int, bool]:
    """A generated text with a labelled string, for training: text, start, end, whether it is a secret."""
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    mixed = lower + lower.upper() + digits

    def word(least: int = 2, most: int = 9) -> str:
        return "".join(rng.choice("aeiourn" if i % 2 else lower) for i in range(rng.randint(least, most)))

    def drawn(alphabet: str, least: int, most: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(least, most)))

    secret = rng.random() < 0.45
    if secret:
        alphabet = rng.choice([mixed, mixed + "+/", mixed + "_-", lower + digits, "0123456789abcdef", "0123456789ABCDEF", lower.upper() + digits])
        value = "".join(rng.choice(alphabet) for _ in range(rng.choice([20, 24, 32, 40, 43, 64])))
        value = rng.choice(["", "", "", "ghp_", "sk-", "xoxb-", "AIza"]) + value
        if rng.random() < 0.3:  # a key at the end of a path or name
            joint = rng.choice("/_-")
            value = joint.join(word() for _ in range(rng.randint(1, 3))) + joint + value
        before = rng.choice(["key: ", "auth=", "Bearer ", "credentials ", 'SECRET_KEY="', "private_key = ", "pass ", "Authorization: ", f"{word()} ", f"{word()}: "])
    elif rng.random() < 0.4:  # strings that look random but open nothing: images, digests, ids, product codes
        before, value = rng.choice([
            lambda: (rng.choice(["data:image/png;base64,", "data:image/jpeg;base64,", "data:font/woff2;base64,", "url(data:image/gif;base64,"]), drawn(mixed + "+/", 40, 200)),
            lambda: (rng.choice(['"integrity": "sha512-', 'integrity="sha384-', "checksum sha256-", " sha1-", "sha512-"]), drawn(mixed + "+/", 27, 86) + "=="),
            lambda: (rng.choice(["checksum: ", "digest ", "Checksum=", 'etag: "', "sha256 "]), drawn(mixed + "+/", 24, 64)),
            lambda: (rng.choice([f"{word()} ", "id=", "uuid: ", "("]), "-".join(drawn("0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12))),
            lambda: (rng.choice([f"{word()} ", "model ", "part no. ", "("]), "-".join(
                rng.choice([word(3, 8).upper(), drawn(lower.upper(), 1, 3) + drawn(digits, 2, 5), drawn(digits, 2, 5) + drawn(lower.upper(), 0, 2)]) for _ in range(rng.randint(3, 5))
            ) + f"-{rng.randint(1, 2030)}"),
        ])()
    else:
        value = rng.choice([
            lambda: "-".join(word() for _ in range(rng.randint(3, 7))) + f"-{rng.randint(1, 2030)}",
            lambda: "_".join(word() for _ in range(rng.randint(3, 6))) + str(rng.randint(0, 99)),
            lambda: "/".join(word() for _ in range(rng.randint(3, 6))) + f"/{rng.randint(1, 9999)}",
            lambda: word(14, 28) + str(rng.randint(0, 999)),
            lambda: f"{rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}-{rng.randint(10, 59)}-{rng.randint(10, 59)}",
            lambda: "".join(word(3, 8).capitalize() for _ in range(rng.randint(3, 5))) + str(rng.randint(1, 9)),
            lambda: rng.choice("=-_") * rng.randint(10, 30) + word() + str(rng.randint(1, 99)),
            lambda: "".join(rng.choice(digits) for _ in range(rng.randint(15, 25))) + rng.choice(["px", "ms", "e"]),
        ])()
        before = rng.choice([f"{word()} ", f"{word()}: ", "https://example.com/", "see ", "file ", "(", "id=", f"{word()}/"])
    start = f"{word()} {word()} {before}"
    return f"{start}{value}{rng.choice([' ', chr(34), '.', ',', ')', chr(10)])}{word()} {word()}", len(start), len(start) + len(value), secret


@functools.lru_cache(maxsize=1)
def trained_network(findings: int = 6000, steps: int = 900, recall: float = RECALL) -> KeyNetwork:
    """Train on generated findings, calibrate and set the threshold on a held-out quarter."""
    rng, random_state = random.Random(3), np.random.default_rng(3)
    made = [made_up_finding(rng) for _ in range(findings)]
    # A key's last part is always random characters; any part of a harmless string is harmless.
    cut = [windows(text, [(start, end)]) for text, start, end, _ in made]
    codes = np.stack([own[-1] if is_secret else rng.choice(own) for own, (*_, is_secret) in zip(cut, made)])
    secret = np.array([m[3] for m in made], float)
    fitted = findings * 3 // 4
    weights = [
        random_state.normal(size=(_PADDING + 1, EMBEDDED)) * 0.3,
        random_state.normal(size=(REACH * EMBEDDED + 1, FILTERS)) * 0.2,
        random_state.normal(size=4 * FILTERS + 1) * 0.1,
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    n_steps = WIDTH - REACH + 1
    for step in range(1, steps + 1):
        chosen = random_state.integers(fitted, size=64)
        margin, pooled, active, patches = _forward(*weights, codes[chosen])
        error = (1 / (1 + np.exp(-margin)) - secret[chosen]) / len(chosen)
        d_pooled = error[:, None] * weights[2][:-1]
        d_active = np.zeros_like(active)
        at, filters = np.arange(len(chosen))[:, None], np.arange(FILTERS)
        d_active[:, BEFORE : BEFORE + INSIDE] += d_pooled[:, None, :FILTERS] / INSIDE
        for i, region in enumerate(REGIONS, 1):
            d_active[at, region.start + active[:, region].argmax(axis=1), filters] += d_pooled[:, i * FILTERS : (i + 1) * FILTERS]
        d_active *= active > 0
        flat = d_active.reshape(-1, FILTERS)
        d_patches = d_active @ weights[1][:-1].T
        d_embedding = np.zeros_like(weights[0])
        for k in range(REACH):
            np.add.at(d_embedding, codes[chosen][:, k : k + n_steps], d_patches[:, :, k * EMBEDDED : (k + 1) * EMBEDDED])
        gradients = [
            d_embedding,
            np.vstack([patches.reshape(-1, REACH * EMBEDDED).T @ flat, flat.sum(axis=0)]),
            np.r_[pooled.T @ error, error.sum()],
        ]
        for i, gradient in enumerate(gradients):  # Adam
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.99 * second[i] + 0.01 * gradient**2
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    held = np.concatenate([_forward(*weights, codes[i : i + 512])[0] for i in range(fitted, findings, 512)])
    truth = secret[fitted:]
    a, b = 1.0, 0.0
    for _ in range(300):  # logistic calibration of the margin
        error = 1 / (1 + np.exp(-np.clip(a * held + b, -30, 30))) - truth
        a, b = a - 0.05 * (error * held).mean(), b - 0.05 * error.mean()
    chance = 1 / (1 + np.exp(-np.clip(a * held + b, -30, 30)))
    threshold = max(0.5, float(np.quantile(chance[truth == 1], 1 - recall)))
    return KeyNetwork(*weights, (float(a), float(b)), threshold)


def highest_chances(network: KeyNetwork, texts: list[str], spans: list[list[tuple[int, int]]]) -> np.ndarray:
    """The chance of every span of every text: that of its likeliest part, as a key may follow a long path or name."""
    counts = [len(parts(*span)) for own in spans for span in own]
    if not counts:
        return np.zeros(0)
    chance = network.chance(np.concatenate([windows(t, own) for t, own in zip(texts, spans)]))
    return np.maximum.reduceat(chance, np.cumsum([0, *counts[:-1]]))


def find_in_texts(network: KeyNetwork, texts: list[str]) -> list[list[dict]]:
    """All findings of each text by start, each with the network's calibrated chance."""
    known = [known_findings(t) for t in texts]
    others = [other_candidates(t, k) for t, k in zip(texts, known)]
    spans = [[(s, e) for s, e, _ in k] + o for k, o in zip(known, others)]
    chance = highest_chances(network, texts, spans)
    out, at = [], 0
    for k, o in zip(known, others):
        own = chance[at : at + len(k) + len(o)]
        at += len(own)
        found = [(s, KINDS.index(kind), e, kind, c) for (s, e, kind), c in zip(k, own)]
        found += [(s, len(KINDS), e, LEARNED, c) for (s, e), c in zip(o, own[len(k) :]) if c >= network.threshold]
        out.append([{"start": s, "end": e, "kind": kind, "chance": float(c)} for s, _, e, kind, c in sorted(found)])
    return out


def find_secrets(docs: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add `secrets`, an array of (start, end, kind, chance) by start, then kind.

    Places are in code points, the end exclusive.  Kinds are `assign`, `access`, `hex` and,
    for strings that only the network recognises, `key`.  Null and empty texts have an
    empty array.  Repeated rows stay; other columns pass through, but for one named `secrets`.
    """
    network = trained_network()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("chance", pa.float64())]))

    def compute(texts: list[str]) -> list[pa.Array]:
        return [pa.array(find_in_texts(network, texts), kind)]

    return add_text_columns(docs, text_col, [T.StructField("secrets", T.ArrayType(SPAN))], compute, keep_text=keep_text)


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every finding replaced by `mask`; findings that overlap share one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(
            F.when(span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    joined = F.aggregate(secrets, start, add, lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(secrets) > 0, joined).otherwise(text)
