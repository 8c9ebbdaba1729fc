import hashlib
import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from fretekit.llm.secrets import find_secrets, mask_secrets, window_entropy

# all credentials below are made up for the test
RULES = [("assign", r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
         ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]


def plain_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, rule, group, least) in enumerate(RULES)
             for m in re.finditer(rule, text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_patterns_equal_plain_search(spark):
    rng = random.Random(2)
    pieces = ["é", " ", "token", "Secret: 'token': 'abcdefghijk'", "API_KEY=", "apikey = \"zzzzzzzz\"", "passwd:short", "ſecret=abcdefgh1",
              "AKIA" + "Q7" * 6, "AKIAQ", "0123456789abcdef" * 2, "deadbeef", "=", ":", "\n", "x", "password:AKIA" + "B2" * 9, "𝒳"]
    rows = [(None, None), (1, ""), (2, "token=" + "a" * 100_000), (2, "token=" + "a" * 100_000)]
    rows += [(k, "".join(rng.choices(pieces, k=rng.randrange(12)))) for k in range(3, 400)]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, spans string")
    got = {}
    for r in find_secrets(docs).collect():
        base = ",".join(s for s in r.spans.split(",") if not s.startswith("entropy"))
        assert hashlib.sha256(base.encode()).hexdigest() == r.base_sha256
        assert [base.count(k) for k in ("assign", "access", "hex")] == [r.n_assign, r.n_access, r.n_hex]
        got[r.doc_id] = base
    assert got == {a: plain_spans(b) for a, b in rows}
    assert find_secrets(docs.limit(0)).count() == 0


def test_window_entropy_equals_definition(spark):
    rng = random.Random(6)
    values = ["".join(rng.choices("abcdefXYZ0123456789+/"[:rng.randrange(1, 21)], k=rng.randrange(20, 70))) for _ in range(60)]

    def plain(s):
        windows = [s[k:k + 20] for k in range(len(s) - 19)]
        return max(-sum(n / 20 * math.log2(n / 20) for n in Counter(w).values()) for w in windows)

    frame = spark.createDataFrame([(v,) for v in values], "v string")
    for r in frame.select("v", window_entropy(F.col("v")).alias("bits")).collect():
        assert abs(r.bits - plain(r.v)) < 1e-9


def test_random_strings_are_added_unless_allowed(spark):
    key = "q7Zr2LxV9bTn4KpW8sYd"
    rows = [(1, f"see {key} here"), (2, f"see example{key}"), (3, "internationalizationally"), (4, f"token={key}"), (5, "4532015112830366453201511283")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.spans for r in find_secrets(docs).collect()} == {1: "entropy:4:24", 2: "", 3: "", 4: "assign:0:26", 5: ""}
    assert find_secrets(docs, allowed=["q7Z"]).where("n_entropy > 0").count() == 0


def test_masking_replaces_spans_only(spark):
    rows = [(1, "ä token=abcdefgh1 ö"), (2, None), (3, "clean"), (4, "secret=AKIA" + "Q7" * 8 + "/x end"), (5, "token=aaaaaaaa\ntoken=bbbbbbbb")]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, spans int")
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: "ä [SECRET] ö", 2: None, 3: "clean", 4: "[SECRET] end", 5: "[SECRET]\n[SECRET]"}


def test_random_letters_are_secrets_and_words_are_not(spark):
    rng = random.Random(5)
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=40)) for _ in range(100)]
    words = ["Donaudampfschifffahrtsgesellschaft", "pneumonoultramicroscopicsilicovolcanoconiosis", "AbstractSingletonProxyFactoryBean",
             "/usr/share/documentation/packages/readme", "the-quick-brown-fox-jumps-over-the-lazy-dog", "abcdefghijklmnopqrstuvwxyz",
             "getElementsByClassNameAndAttribute", "MAXIMUM_NUMBER_OF_CONNECTIONS_PER_HOST"]
    docs = spark.createDataFrame([(k, f"see {v} here") for k, v in enumerate(keys + words)], "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(docs).where("n_entropy > 0").collect()}
    assert len(found & set(range(100))) >= 95 and not found - set(range(100))


def test_secrets_joined_to_a_pattern_match_are_found(spark):
    access, key = "AKIA" + "Q7" * 8, "q7Zr2LxV9bTn4KpW8sYdq7Zr2LxV9bTn4KpW8sYd"
    docs = spark.createDataFrame([(1, f"id {access}/{key} end"), (2, f"id {key}/{access}/{key} end"), (3, f"{access}/short")], "doc_id long, text string")
    assert {r.doc_id: r.spans for r in find_secrets(docs).collect()} == {
        1: "access:3:23,entropy:23:64", 2: "entropy:3:44,access:44:64,entropy:64:105", 3: "access:0:20"}
    assert {r.doc_id: r.text for r in mask_secrets(docs).collect()} == {
        1: "id [SECRET][SECRET] end", 2: "id [SECRET][SECRET][SECRET] end", 3: "[SECRET]/short"}


def test_time_grows_in_step_with_the_text(spark):
    # credentials made up for the test
    line = "token=abcdefgh1 q7Zr2LxV9bTn4KpW8sYd, 𝒳é "
    took, n = {}, {}
    for often in (1000, 1000, 10_000):
        docs = spark.createDataFrame([(1, line * often)], "doc_id long, text string")
        begin = time.monotonic()
        n[often] = find_secrets(docs).select("n_assign", "n_entropy").first()
        text = mask_secrets(docs).first().text
        took[often] = time.monotonic() - begin
        assert tuple(n[often]) == (often, often) and text == "[SECRET] [SECRET], 𝒳é " * often
    assert took[10_000] < 25 * took[1000] + 2
