import random
import re
from collections import Counter

from fretekit.llm.host_rules import judge_documents

SPACE = r"[\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    grams = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = {g for g, n in Counter(grams).items() if n > 1}
    covered = {k + j for k, g in enumerate(grams) if g in often for j in range(8)}
    lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_definition(spark):
    rng = random.Random(1)
    rows = [(None, None), (1, ""), (2, " \n\n "), (3, "a\x1cb\x0bc\r\nd\r\nd\n"), (4, "é#|ü " * 5000), (4, "é#|ü " * 5000)]
    for k in range(5, 150):
        words = [rng.choice(["the", "of", "ab<c", "näh", "x", "$5"]) for _ in range(rng.randrange(1, 60))]
        rows.append((k, "".join(w + rng.choice([" ", " ", "  ", "\n", "\t"]) for w in words * rng.choice([1, 1, 2]))))
    docs = spark.createDataFrame([(a, b, "h", 1) for a, b in rows], "doc_id long, text string, source string, n_words int")
    got = sorted((r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                 for r in judge_documents(docs).collect())
    assert got == sorted((a or 0, *plain_measures(b)) for a, b in rows)


def test_hosts_are_judged_on_shrunk_rates(spark):
    good, bad = " ".join(f"w{k}" for k in range(40)), "too short"
    rows = [("clean", good)] * 300 + [("clean", bad)] * 5 + [("junk", bad)] * 95 + [("junk", good)] * 5 + [("tiny", bad), ("tiny", good)]
    rows += [(f"h{k}", good) for k in range(30)] + [(None, good), (None, bad)]
    docs = spark.createDataFrame([(k, t, h) for k, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    got = {(h, t == bad): set() for h, t in rows}
    for r in judge_documents(docs).collect():
        h, t = rows[r.doc_id]
        got[h, t == bad].add((r.base_failed, r.kept))
    assert got == {(h, short): {(short, not short and h != "junk")} for h, short in got}
    assert judge_documents(docs.limit(0)).count() == 0
