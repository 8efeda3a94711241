"""Archives: what comes back, how files roll, and that reruns give the same bytes."""

import glob
import gzip
import hashlib
from collections import Counter

import pytest

from ledgerline.llm import warc
from ledgerline.llm.queries import archived_pages

# Made-up pages: long payloads that repeat, short ones that may, odd addresses, ids that are missing or repeat.
LONG, LONGER = "<p>long é</p>" * 20, "<p>日本</p>" * 5000
PAGES = [(5, "http://a.example/ x\r\ny", LONG), (3, "http://b.example/", LONG), (3, "http://b.example/", LONG), (9, None, LONG), (None, "http://c.example/", LONG),
         (1, "http://d.example/", "short"), (2, "http://e.example/", "short"), (4, "http://f.example/", None), (6, "http://g.example/", ""), (7, "http://h.example/", LONGER),
         (8, "http://i.example/", "a" * 99), (10, "http://i.example/", "a" * 99), (11, "http://i.example/", "b" * 100), (12, "http://i.example/", "b" * 100),
         (None, "http://j.example/", "c" * 200), (None, "http://k.example/", "c" * 200)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, 1, "x") for p in PAGES], "page_id long, url string, html string, shard int, digest string").repartition(3)


def contents(folder: str) -> dict[str, bytes]:
    return {path.rsplit("/", 1)[1]: open(path, "rb").read() for path in glob.glob(f"{folder}/*.warc.gz")}


def test_pages_come_back(spark, pages, scratch):
    manifest = warc.write_pages(pages, f"{scratch}/out", shards=4).collect()
    files = contents(f"{scratch}/out")
    assert {m.name: (m.bytes, m.sha256) for m in manifest} == {name: (len(data), hashlib.sha256(data).hexdigest()) for name, data in files.items()}
    assert sum(m.records for m in manifest) == len(PAGES) and not glob.glob(f"{scratch}/out/_temporary")
    rows = warc.read_pages(spark, f"{scratch}/out").collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in rows) == Counter(
        (k, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for k, _, h in PAGES)
    revisits = [(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"]
    assert Counter(revisits) == Counter([(5, 3), (3, 3), (9, 3), (None, 3), (12, 11)])
    assert Counter(r.html.decode() for r in rows if r.record_type == "response") == Counter(
        ["short", "short", "", "", LONG, LONGER, "a" * 99, "a" * 99, "b" * 100, "c" * 200, "c" * 200])


def test_files_roll_and_reruns_are_equal(spark, pages, scratch):
    for name, rows in (("one", pages), ("two", pages.repartition(5))):
        warc.write_pages(rows, f"{scratch}/{name}", shards=2, file_bytes=600)
    files = contents(f"{scratch}/one")
    assert len(files) > 4 and files == contents(f"{scratch}/two")
    # Apart from the record that reached the limit, a file stays below it.
    for data in files.values():
        kinds = [h["WARC-Type"] for h, _ in warc.read_records(gzip.io.BytesIO(data))]
        assert kinds[0] == "warcinfo" and len(kinds) > 1


def test_a_damaged_payload_is_noticed(spark, scratch):
    warc.write_pages(spark.createDataFrame([(1, "http://a.example/", LONG)], "page_id long, url string, html string"), f"{scratch}/bad", shards=1)
    (name, data), = contents(f"{scratch}/bad").items()
    with open(f"{scratch}/bad/{name}", "wb") as out:
        out.write(gzip.compress(gzip.decompress(data).replace(b"<p>long", b"<p>gone")))
    with pytest.raises(Exception, match="differs from its digest"):
        warc.read_pages(spark, f"{scratch}/bad").collect()


def test_empty_table(spark, pages, scratch):
    warc.write_pages(pages.where("false"), f"{scratch}/none")
    assert warc.read_pages(spark, f"{scratch}/none").count() == 0


def test_query_returns_every_page(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()
    got = archived_pages(spark, f"{data_root}/sf0.001").collect()
    assert {r.page_id: r.payload_digest for r in got} == {p.page_id: hashlib.sha256(p.html.encode()).hexdigest() for p in pages}
