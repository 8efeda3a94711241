"""Fill-in-the-middle texts against a version that works on whole strings."""

import hashlib
from collections import Counter

import pytest

from ledgerline.llm import infilling
from ledgerline.llm.queries import infilled_documents


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text: str) -> tuple:
    h = [int(digest(f"1:{'' if doc_id is None else doc_id}")[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: null, empty, with a mark, with wide characters, and much longer than a piece.
    odd = [None, "", "a", "has <S> in it", "<M", "日本語 𝄞 text", "x" * 30_000, "é𝄞" * 12_345, "same", "same"]
    return [(k, t) for k, t in enumerate(odd)] + [(k, f"text {k} " * (k % 50)) for k in range(100, 250)] + [(5, "again"), (None, "no id"), (8, "same")]


def test_pieces_join_to_the_expected_texts(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, piece string")
    pieces = infilling.infilled_pieces(docs)
    want = [expected(k, t or "") for k, t in texts]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    got = infilling.infilled_texts(pieces).collect()
    assert Counter((r.doc_id and int(r.doc_id), *r[1:]) for r in got) == Counter(want)
    digests = infilling.infilled_digests(pieces).collect()
    assert Counter((r.doc_id and int(r.doc_id), *r[1:]) for r in digests) == Counter((*w[:5], digest(w[5]), digest(t or "")) for w, (_, t) in zip(want, texts, strict=True))
    assert infilling.infilled_digests(infilling.infilled_pieces(docs.where("false"))).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
@pytest.mark.parametrize("doc_id", range(12))
def test_text_is_restored_wherever_pieces_end(doc_id, size):
    text = "a <P text with <<M and S> in it, 𝄞"
    *_, form, _, _, output = expected(doc_id, text)
    parts = infilling.restored_parts(form, [output[k:k + size] for k in range(0, len(output), size)])
    assert "".join(part for _, part in sorted(parts)) == text


def test_query_columns(spark, data_root):
    rows = infilled_documents(spark, f"{data_root}/sf0.001")
    assert rows.dtypes == [("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"), ("middle_chars", "bigint"),
                           ("output_sha256", "string"), ("restored_sha256", "string")]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    assert {r.doc_id: r.restored_sha256 for r in rows.collect()} == {k: digest(t) for k, t in texts.items()}
