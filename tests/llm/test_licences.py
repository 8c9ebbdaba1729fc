import random
import re

from fretekit.llm.licences import NAMES, NOTICES, scan_licences

MIT = NOTICES[0].text


def plain_names(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(k, label) for phrase, label in NAMES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_names_equal_plain_search(spark):
    rng = random.Random(3)
    pieces = ["MIT", "mit", " ", "-", "License", "license", "GENERAL public", "Apache\nLicense", "é", "ſ", "K", "7", "general", "license mit license", "𝒳", "_"]
    rows = [(1, None), (2, ""), (None, "MIT License"), (None, "MIT License"), (3, "word " * 100_000 + "mit license " * 20_000)]
    rows += [(k, "".join(rng.choice(pieces) + rng.choice([" ", "", "\t"]) for _ in range(rng.randrange(15)))) for k in range(4, 500)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, words string").repartition(6)
    got = sorted((r.doc_id or 0, r.n_words, [(n.start, n.label) for n in r.named]) for r in scan_licences(docs).collect())
    assert got == sorted((i or 0, *plain_names(text)) for i, text in rows)
    assert scan_licences(docs.limit(0)).count() == 0


def test_notices_are_found_in_place(spark):
    filler = "Some words of the text that is before it. "
    changed = MIT.replace("merge, ", "").replace("whom the Software is", "whom it is")
    scattered = " ".join(sorted(MIT.split()))
    rows = [(k, filler * 3 + notice.text.upper() + " " + filler) for k, notice in enumerate(NOTICES)]
    rows += [(100, changed), (101, scattered), (102, MIT.replace("free of charge", "for money")), (103, MIT * 200), (104, filler * 50), (105, MIT[60:] + MIT[:60])]
    got = {r.doc_id: r.notices for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, notice in enumerate(NOTICES):
        assert (notice.label, 27, 1.0) in [tuple(n) for n in got[k]], notice
        assert {n.label for n in got[k]} == {notice.label}
    assert [n.label for n in got[100]] == ["mit"] and 0.3 < got[100][0].share < 1
    assert got[101] == got[102] == got[104] == [] and [tuple(n) for n in got[103]] == [("mit", 0, 1.0)]
    assert [n.label for n in got[105]] == ["mit"]
