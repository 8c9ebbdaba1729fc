"""Find and mask credentials in documents, with built-in column functions only.

Three patterns find the usual shapes: an assignment to a name like ``token``, a cloud access key
and a long hexadecimal number.  Beyond them, long strings of letters, digits and ``+/=_-`` count as
secrets when their characters look random: the Shannon entropy of some 20-character window exceeds the
limit of the string's character class.  Strings of letters only need capitals that change too often for joined
words, or a higher entropy.  Strings of digits only are not measured, as long numbers are common, nor are strings that match the allow-list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretekit.llm.columns import once, running_sums

#: Kind, pattern, the group that must be long enough, and its least length; in order of precedence.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
WINDOW = 20
#: Character classes, the first that fits counts, and the bits per character beyond which a window looks random.
CLASS_LIMITS = [(r"^[0-9]+$", 9.0), (r"^[0-9a-fA-F]+$", 3.0), (r"[0-9]", 3.85), (r"(?:[A-Z]+[a-z]{1,2}){2}[A-Z]", 3.6),
                (r"^(?:[a-z]+|[A-Z]+)$", 3.8), (r"^[A-Za-z]+$", 3.95)]
#: Strings that only look like secrets: placeholders and runs of one character, of counting digits or of the alphabet.
ALLOWED = [r"(?i)example|placeholder|dummy|changeme|your[_-]", r"(.)\1{7}", r"01234567|12345678", r"(?i)abcdefgh"]
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _matches(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the pattern's matches: the text between matches and the matches add up to positions."""
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                       lambda f, c: F.struct(f.alias("value"), F.length(c).alias("size")))

    def spans(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, m: (F.length(gap) + F.length(m["value"])).cast("bigint"))
        return F.array_compact(F.zip_with(once(steps, running_sums), found, lambda end, m: F.when(m["size"] >= least, F.struct(
            (end - F.length(m["value"])).cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"),
            F.lit(kind).alias("kind"), m["value"].alias("value")))))

    return F.when(text.rlike(pattern), once(found, spans)).otherwise(F.array().cast(SPAN))


def window_entropy(value: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``width`` characters in a row.

    Sliding by one changes two counts: that of the character that leaves and that of the one that
    enters, so the sum of ``n * log2(n)`` over the counts is updated by these two alone.
    """
    chars = F.split(value, "")

    def count(part: Column, char: Column) -> Column:
        return F.size(F.filter(part, lambda c: c == char))

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def slide(state: Column, at: Column) -> Column:
        kept, all_chars = F.slice(state["chars"], at + 1, width - 1), state["chars"]
        left, entered = count(kept, F.element_at(all_chars, at)), count(kept, F.element_at(all_chars, at + width))
        total = state["sum"] - term(left + 1) + term(left) + term(entered + 1) - term(entered)
        return F.struct(all_chars.alias("chars"), total.alias("sum"), F.least(state["least"], total).alias("least"))

    first = F.slice(chars, 1, width)
    begin = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + term(count(first, c)))
    least = F.aggregate(F.when(F.length(value) > width, F.sequence(F.lit(1), F.length(value) - width)).otherwise(
        F.array().cast("array<int>")), F.struct(chars.alias("chars"), begin.alias("sum"), begin.alias("least")),
        slide, lambda s: s["least"])
    return F.log2(F.lit(float(width))) - least / width


def _looks_random(value: Column, allowed: list[str]) -> Column:
    limit = F.lit(9.0)
    for pattern, bits in reversed(CLASS_LIMITS):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
    known = F.lit(False)
    for pattern in allowed:
        known = known | value.rlike(pattern)
    return F.when(known | (limit > 8), False).otherwise(window_entropy(value) > limit)


def _events(spans: Column, begin: int, end: int) -> Column:
    """Both ends of all spans, as places with a number each."""
    return F.flatten(F.transform(spans, lambda s: F.array(
        F.struct(s["start"].alias("at"), F.lit(begin).cast("bigint").alias("step")),
        F.struct(s["end"].alias("at"), F.lit(end).cast("bigint").alias("step")))))


def _swept(events: Column, use) -> Column:
    """``use`` applied to the sorted events and the sums of their numbers up to each."""
    return once(F.array_sort(events), lambda e: once(F.transform(e, lambda x: x["step"]), lambda steps: once(
        running_sums(steps), lambda sums: use(e, sums))))


def _outside(candidates: Column, spans: Column) -> Column:
    """Pieces of the candidates, long enough to be tested, that none of the ``spans`` covers."""
    begun, covered = 1 << 40, 1 << 20  # a sum tells which candidate began last, how many spans are open, and if a candidate is

    def pieces(events: Column, sums: Column) -> Column:
        def piece(state: Column, k: Column) -> Column:
            own = F.get(candidates, (F.shiftright(state, 40) - 1).cast("int"))
            begin, end = F.get(events, k)["at"], F.get(events, k + 1)["at"]
            return F.when((state % begun == 1) & (end - begin >= WINDOW), F.struct(
                begin.alias("start"), own["rank"].alias("rank"), end.alias("end"), own["kind"].alias("kind"),
                F.substring(own["value"], begin - own["start"] + 1, end - begin).alias("value")))

        return F.array_compact(F.transform(sums, piece))

    return F.when(F.size(spans) == 0, candidates).otherwise(_swept(
        F.concat(_events(candidates, begun + 1, -1), _events(spans, covered, -covered)), pieces))


def with_spans(docs: DataFrame, text_col: str = "text", allowed: list[str] | None = None,
               into: str = "spans") -> DataFrame:
    """Add the column ``into``: all secret spans by start, positions in characters, end exclusive."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    allowed = ALLOWED if allowed is None else allowed
    base = F.flatten(F.array(*[_matches(text, kind, rank, *rule) for rank, (kind, *rule) in enumerate(PATTERNS)]))
    more = _matches(text, "entropy", len(PATTERNS), CANDIDATE, 0, WINDOW)
    pieces = _outside(F.col("_more"), F.col(into))
    new = F.filter("_more", lambda m: _looks_random(m["value"], allowed))
    return (docs.withColumns({into: F.array_sort(base), "_more": more}).withColumn("_more", pieces)
            .withColumn(into, F.array_sort(F.concat(into, new))).drop("_more"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allowed: list[str] | None = None) -> DataFrame:
    """Secrets of every document.

    Returns ``id_col``, ``n_assign``, ``n_access``, ``n_hex``, ``n_entropy``, ``base_sha256`` (digest of the
    listed pattern matches) and ``spans`` (``kind:start:end`` of all secrets, joined by commas).  A missing text
    counts as empty and has none; repeated rows are returned repeatedly; other columns are ignored.
    """
    found = with_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", allowed)
    kinds = [kind for kind, *_ in PATTERNS] + ["entropy"]
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}")
              for kind in kinds]
    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(F.col("id").alias(id_col), *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]",
                 allowed: list[str] | None = None) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; texts without one stay as they are.

    Overlapping secrets become one mask.  All rows and columns stay.
    """
    text = F.col(text_col)

    def masked(events: Column, open_spans: Column) -> Column:
        pairs = F.zip_with(events, open_spans, lambda e, n: F.struct(e["at"].alias("at"), e["step"].alias("step"), n.alias("n")))
        begins = F.filter(pairs, lambda p: (p["n"] == 1) & (p["step"] == 1))
        ends = F.filter(pairs, lambda p: p["n"] == 0)

        def between(chars: Column, ends: Column) -> Column:
            edges = F.concat(F.transform(begins, lambda p: p["at"]), F.array(F.size(chars)))
            return F.transform(edges, lambda at, k: once(F.coalesce(F.get(ends, k - 1)["at"], F.lit(0)), lambda end: F.array_join(
                F.slice(chars, end + 1, at - end), "")))

        return F.array_join(once(F.split(text, ""), lambda chars: once(ends, lambda e: between(chars, e))), mask)

    masked = _swept(_events(F.col("_spans"), 1, -1), masked)
    return (with_spans(docs, text_col, allowed, "_spans")
            .withColumn(text_col, F.when(F.size("_spans") > 0, masked).otherwise(text)).select(docs.columns))
