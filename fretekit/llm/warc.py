"""Web archives: write page captures as WARC records, read them back, and merge their indexes.

Archives are WARC 1.1 files, gzip-compressed, written by Spark's text writer (which names them
``part-*.txt.gz``).  Each file holds the captures of one task in order of URL key and time, so its index is
a sorted run.  ``capture_history`` merges the runs: index lines are dealt out by ranges of the sort key, and
within a range the runs are merged with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
#: Payloads below this size are always stored, even if they repeat.
LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 20_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("run string, page_id long, url string, captured string, record_type string, refers_to long, "
          "payload_bytes long, payload_digest string, payload string")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top domain down, then the rest, lower-cased, without scheme."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_extract(plain, r"^[^/?#:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.substring(plain, F.length(host) + 1, F.length(plain)))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   captured: Column | str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page below ``path``.

    Of captures with equal payloads of ``LEAST_SHARED_BYTES`` or more, the one with the largest id is stored and
    the others refer to it.  A missing payload is stored as an empty one.  ``captured`` is the capture time, as a
    column or as one value for all pages.
    """
    html = F.coalesce(F.col(payload_col), F.lit(""))
    when = F.lit(captured) if isinstance(captured, str) else captured
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), when.alias("captured"),
                        html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("n"))
    stored = (rows.where(F.col("n") >= LEAST_SHARED_BYTES).groupBy("digest", "n")
              .agg(F.max("id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1"))
    rows = rows.join(stored, ["digest", "n"], "left").withColumn("again", F.coalesce(F.expr("id <> keeper"), F.lit(False)))

    def urn(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n"), F.lit(END))
    block = F.when(F.col("again"), http).otherwise(F.concat(http, F.col("html")))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("id"))),
        # null parts are left out
        F.concat(F.lit("WARC-Target-URI: "), F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        F.concat(F.lit("WARC-Date: "), F.col("captured")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(F.col("again"), F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), urn(F.col("keeper")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    (rows.withColumn("block", block).sortWithinPartitions(url_key(F.col("url")), "captured", "id")
     .select(F.concat(head, F.lit(END), F.col("block")).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """Header fields up to the blank line; None at the end of the file."""
    first = stream.readline()
    if not first:
        return None
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def records(data: bytes) -> Iterator[dict]:
    """All records of one compressed archive, in order; digests of stored payloads are computed anew."""

    def page(urn: str) -> int | None:
        number = urn.removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    with gzip.open(io.BytesIO(data)) as stream:
        while (head := _headers(stream)) is not None:
            block = io.BytesIO(stream.read(int(head["Content-Length"])))
            size = int(_headers(block)["Content-Length"])
            payload = block.read()
            again = head["WARC-Type"] == "revisit"
            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
            if not again and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            if stream.read(len(END)) != END.encode():
                raise ValueError(f"record {head['WARC-Record-ID']} does not end where it should")
            yield {"page_id": page(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"), "captured": head.get("WARC-Date"),
                   "record_type": head["WARC-Type"], "refers_to": page(head["WARC-Refers-To"]) if again else None,
                   "payload_bytes": size, "payload_digest": digest, "payload": None if again else payload.decode()}


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the archives below ``path``, with the archive it stands in as ``run``.

    ``payload`` is filled for stored records if ``payloads`` is true.  A damaged record stops the reading.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, data in zip(frame["path"], frame["content"]):
                part, size = [], 0
                for record in records(data):
                    if not payloads:
                        record["payload"] = None
                    part.append({"run": name} | record)
                    size += len(record["payload"] or "") + 500
                    if size > 8 << 20:
                        yield _frame(part)
                        part, size = [], 0
                yield _frame(part)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(run, RECORD)


def _frame(rows: list[dict]) -> pd.DataFrame:
    names = [field.split()[0] for field in RECORD.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def merge_runs(runs: Iterable[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree: one comparison per level for each item taken."""
    sources = [iter(run) for run in runs]
    k = len(sources)

    def following(source: Iterator) -> tuple:
        for item in source:
            return 0, item
        return (1,)  # after all items

    heads = [following(s) for s in sources]
    losers: list[int | None] = [None] * max(k, 1)

    def play(player: int) -> None:
        """Move up from the player's leaf; the loser of each match stays, the winner goes on to place 0."""
        node = (player + k) // 2
        while node:
            if losers[node] is None:
                losers[node] = player
                return
            if heads[losers[node]] < heads[player]:
                losers[node], player = player, losers[node]
            node //= 2
        losers[0] = player

    for player in range(k):
        play(player)
    while k and len(heads[winner := losers[0]]) == 2:
        yield heads[winner][1]
        heads[winner] = following(sources[winner])
        play(winner)


def capture_history(captures: DataFrame) -> DataFrame:
    """Captures in global order of URL key, time and page id.

    ``captures`` holds sorted runs (column ``run``), as ``read_archives`` returns them.  Rows are dealt out by
    ranges of the whole sort key, so one often captured URL spreads over several tasks.  A missing URL or time
    sorts first, as an empty one; a missing id sorts before all others.
    """
    order = ["url_key", "captured_key", "id_key"]
    keyed = captures.drop("payload").withColumns({
        "url_key": url_key(F.col("url")), "captured_key": F.coalesce("captured", F.lit("")),
        "id_key": F.coalesce("page_id", F.lit(-1 << 63))})
    columns = keyed.columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, rows = defaultdict(list), []
        for frame in frames:
            rows.append(frame)
        if not rows:
            return
        whole = pd.concat(rows, ignore_index=True)
        for at, (name, *key) in enumerate(zip(whole["run"], *[whole[c] for c in order])):
            runs[name].append((*key, at))
        # a shuffle may hand over the blocks of a run in any order; sorting a sorted run takes one look at each row
        merged = [key[-1] for key in merge_runs(sorted(r) for r in runs.values())]
        for start in range(0, len(merged), 10_000):
            yield whole.iloc[merged[start:start + 10_000]]

    return keyed.repartitionByRange(*order).mapInPandas(run, keyed.schema).select(*columns).drop("captured_key", "id_key")
