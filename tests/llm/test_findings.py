"""Secrets, personal data and page text on small made-up texts; no credential or person is real."""

import random
import re
import time
import tracemalloc

import numpy as np
import pytest

from clickflow.llm import page_text, personal_data, secrets

HEX = "0123456789abcdef" * 2


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, known string")


def test_fixed_secrets_and_masking(spark):
    texts = [None, "", f'é token = "{HEX}" end', "password: short", "AKIA0123456789AB and passwd=abcdefgh", HEX]
    found = secrets.find_secrets(frame(spark, texts), keep_text=True)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert spans[0] == spans[1] == spans[3] == []
    assert spans[2] == [("assign", 2, 43), ("hex", 11, 43)]
    assert spans[4] == [("access", 0, 16), ("assign", 21, 36)]
    assert spans[5] == [("hex", 0, 32)]
    masked = {r.doc_id: r.m for r in found.select("doc_id", secrets.masked(found.text, found.secrets).alias("m")).collect()}
    assert masked == {0: None, 1: "", 2: 'é [secret]" end', 3: "password: short", 4: "[secret] and [secret]", 5: "[secret]"}


def test_network_on_findings_it_has_not_seen():
    network, rng = secrets.trained_network(), random.Random(1234)
    made = [secrets.made_up_finding(rng) for _ in range(1000)]
    chance = secrets.highest_chances(network, [t for t, *_ in made], [[(s, e)] for _, s, e, _ in made])
    truth = np.array([m[3] for m in made])
    assert (chance[truth] >= network.threshold).mean() > 0.9
    assert (chance[~truth] >= network.threshold).mean() < 0.02


def test_keys_within_long_strings():
    # Made-up keys and paths.
    path = "/srv/projects/website/releases/current/shared/configuration/production-2024/"
    key = "q7Rz2LkX9vTb4NwY8mHc5PdJ3sGf6KaV1xUe0ZoQ"
    strings = [path + key, f"{path}{key}/notes/about/the/former/releases", path * 3 + key, path, path * 20]
    texts = [f"see {s} there" for s in strings]
    found = secrets.find_in_texts(secrets.trained_network(), texts)
    assert [[(f["start"], f["end"], f["kind"]) for f in own] for own in found] == [[(4, 4 + len(s), "key")] for s in strings[:3]] + [[], []]


def test_random_looking_strings_that_open_nothing():
    # Made-up image data, digests, ids and product codes.
    rng = random.Random(99)
    data = "".join(rng.choice("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789+/") for _ in range(3000))
    texts = [
        f'<img src="data:image/png;base64,{data}" alt="x">', f'"integrity": "sha512-{data[:86]}=="', f"lodash sha512-{data[100:186]}== ok",
        "order MODEL-XR2000-SERIES-2024B today", "row 550e8400-e29b-41d4-a716-446655440000 is new",
    ]
    assert secrets.find_in_texts(secrets.trained_network(), texts) == [[]] * len(texts)


def found_personal(spark, texts):
    return {r.doc_id: r for r in personal_data.find_personal_data(spark, frame(spark, texts)).collect()}


def test_known_personal_data_against_plain_patterns(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng = random.Random(5)
    parts = ["a@b.co", "x_y@mail-1.example.com", "1.2.3.4", "256.1.1.1", "001.002.3.4", "4111 1111 1111 1111", "4111111111111112", "+1 (743) 555-0100", "+12", " ", "-", ".", "@", "é", "7", "+", "text"]
    texts = [None, "", "1" * 6000, "a" * 50_000, "1 " * 4000] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 9))) for _ in range(300)]
    found = found_personal(spark, texts)
    for i, text in enumerate(texts):
        expected = sorted(
            (m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if passes(kind, m[0])
        )
        assert [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in found[i].known] == expected, text


def test_contexts_of_known_data_find_unknown_identifiers(spark):
    seeds = [f"please call anna{i} call me +1 743 555 01{i:02d} today".replace(f"anna{i} ", "") for i in range(8)]
    found = found_personal(spark, [*seeds, "please call me 743-555-0199 today", "chapter number 743-555-0199 ends", "nothing"])
    assert [s.value for s in found[8].discovered] == ["743-555-0199"]
    assert found[9].discovered == found[10].discovered == []


def test_identifiers_end_where_their_last_letter_or_digit_does(spark):
    # Made-up numbers and codes.
    seeds = [f"please call me +1 743 555 01{i:02d} today" for i in range(8)]
    long = "-".join(["4711", "ab12"] * 10)
    after = {"743-555-0199": [".", "-", "/", "...", ". Thanks", ", or", ""], long: ["", ".", " today"]}
    cases = [(f"please call me {value}{end}", [value]) for value, ends in after.items() for end in ends]
    cases += [(f"please call me {value}", []) for value in ("743-555-0199@", "743/555/0199_b", "1/" * 50_000 + "1@", "12-34.")]
    found = found_personal(spark, [*seeds, *(text for text, _ in cases)])
    for i, (text, values) in enumerate(cases, len(seeds)):
        assert [s.value for s in found[i].discovered] == values, text[:60]


def test_found_identifiers_lead_to_further_patterns(spark):
    # Made-up numbers: the second wording never stands before a phone number with a plus sign.
    seeds = [f"please call me +1 743 555 01{i:02d} today" for i in range(30)]
    shared = [f"{words} 743-555-02{i:02d} today" for i in range(8) for words in ("please call me", "my extension is")]
    found = found_personal(spark, [*seeds, *shared, "my extension is 743-555-0299", "the chapter is 743-555-0299"])
    assert [s.value for s in found[46].discovered] == ["743-555-0299"]
    assert found[47].discovered == []


def test_two_long_words_are_a_context(spark):
    words = "kontaktnummernverzeichnis" * 3 + " " + "rufbereitschaftsnummer" * 3
    found = found_personal(spark, [*(f"{words} +1 743 555 01{i:02d}" for i in range(8)), f"{words} 743-555-0199"])
    assert [s.value for s in found[8].discovered] == ["743-555-0199"]


def test_texts_full_of_numbers(spark):
    # Made-up addresses; a hundred thousand in one text, each beside a code that is none.
    n = 100_000
    text = "".join(f"10.0.{i % 256}.7 x{i + 10_000_000} " for i in range(n))
    start = time.monotonic()
    found = found_personal(spark, [text])[0]
    assert time.monotonic() - start < 60
    assert len(found.known) == n and found.discovered == []
    assert all(text[s.start : s.end] == s.value for s in found.known[:: n // 50])


def test_no_rows_and_repeated_rows(spark):
    assert personal_data.find_personal_data(spark, frame(spark, [])).collect() == []
    assert secrets.find_secrets(frame(spark, [])).collect() == []
    twice = frame(spark, ["a@b.co"]).union(frame(spark, ["a@b.co"]))
    assert [len(r.known) for r in personal_data.find_personal_data(spark, twice).collect()] == [1, 1]


def test_blocks_survive_broken_markup():
    page = "<p>a &amp; b<br>c <b>d<p>e</div></p><script>var t='</p>'</script><!-- x <p> --><li>f<li>g < h<style>i"
    assert [t for t, _ in page_text.blocks(page)] == ["a & b c d", "e", "f", "g < h"]
    for odd in ("", "<", "</", "<!--", "<script>", "<a href='", "x" * 10, "<div>" * 3000):
        page_text.blocks(odd)


def test_names_after_a_long_attribute_describe_a_block():
    (_, plain), = page_text.blocks('<div class="comments">I agree.</div>')
    (_, styled), = page_text.blocks(f'<div style="{"margin: 0; " * 200}" class="comments">I agree.</div>')
    assert (plain == styled).all()


def test_main_text_of_pages_it_has_not_seen(spark):
    page = (
        '<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy this now.</div>'
        "<article><h1>A  title</h1><p>First &eacute; paragraph\nof the text.</p><p>Second one.</p></article>"
        '<div class="comments"><p>I agree with you.</p></div><footer>&copy; someone</footer></body></html>'
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()} == {
        1: "A title\nFirst é paragraph of the text.\nSecond one.", 2: "", 3: "",
    }


def test_labels_of_generated_pages():
    model, rng, wrong, total = page_text.trained_labeller(), random.Random(77), 0, 0
    for _ in range(150):
        page, labels = page_text.made_up_page(rng)
        chance = page_text.label(model, [np.stack([f for _, f in page_text.blocks(page)])])[0]
        wrong, total = wrong + ((chance >= 0.5) != np.array(labels)).sum(), total + len(labels)
    assert wrong / total < 0.02


def test_a_page_of_very_many_blocks_takes_bounded_memory():
    model = page_text.trained_labeller()
    short, long = "<article><p>Some words of the text.</p></article>", "<article>" + "<p>a b</p>" * 50_000 + "</article>"
    alone = page_text.main_texts(model, [short])
    tracemalloc.start()
    texts = page_text.main_texts(model, [short] * 100 + [long] + [short] * 27)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6
    assert texts[:100] + texts[101:] == alone * 127 and set(texts[100].split("\n")) <= {"a b", ""}
