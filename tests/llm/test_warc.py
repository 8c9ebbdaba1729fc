import hashlib
import random

from fretekit.llm.warc import capture_history, merge_runs, read_archives, url_key, write_archives


def test_round_trip_returns_every_payload(spark, tmp_path):
    rng = random.Random(3)
    big = ["é<p>" * 300 + str(k) for k in range(4)] + ["x" * 1000, "x" * 999, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40]
    rows = [(k, f"http://h{k % 5}.example.org/{k}", rng.choice(big)) for k in range(200)]
    rows += [(500, None, None), (501, "", ""), (502, "http://a\r\nb", "\r\n\r\n"), (None, "u", "no id"), (503, "u", "y" * 500_000), (503, "u", "y" * 500_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    write_archives(pages, str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a"), payloads=True).collect()
    stored = {r.page_id: r.payload for r in found if r.record_type == "response"}
    got = sorted(((r.page_id or -1), r.payload if r.refers_to is None else stored[r.refers_to]) for r in found)
    assert got == sorted(((i if i is not None else -1) or (i or -1), h or "") for i, _, h in rows)
    largest = {}
    for i, _, h in rows:
        largest[h] = max(largest.get(h, -1), -1 if i is None else i)
    for r in found:
        text = r.payload if r.refers_to is None else stored[r.refers_to]
        again = len(text.encode()) >= 1000 and largest[text] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", largest[text]) if again else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), hashlib.sha1(text.encode()).hexdigest())
    write_archives(pages.limit(0), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0


def test_histories_are_in_global_order(spark, tmp_path):
    rng = random.Random(4)
    rows = [(k, f"http://{rng.choice('ab')}.org/{rng.randrange(9)}", "x", f"2024-01-{rng.randrange(10, 29)}T00:00:00Z") for k in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, at string").repartition(7)
    write_archives(pages, str(tmp_path / "a"), captured=pages["at"])
    got = [(r.url_key, r.captured, r.page_id) for r in capture_history(read_archives(spark, str(tmp_path / "a"))).collect()]
    assert got == sorted(got) and len(got) == 900
    assert got[0][0] == "org,a)/0"


def test_merge_of_runs():
    rng = random.Random(5)
    for k in range(9):
        runs = [sorted(rng.choices(range(30), k=rng.randrange(12))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_keys(spark):
    urls = ["HTTPS://Blog.Example.com:80/a?b#c", "no scheme", None, ""]
    frame = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in frame.select(url_key(frame["u"])).collect()] == ["com,example,blog):80/a?b#c", "no scheme)", ")", ")"]
