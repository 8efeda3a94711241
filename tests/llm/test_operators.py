"""Each corpus operator against a brute-force version, on small rows made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import fingerprint, language, mixing, ngram_join, packing, personal_data, token_counts, topk_search, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 200, 5)]
    texts = [None, "", "   \n", "one", "One", "a b c", "it's <|endoftext|> 日本 12", *near, prose(2, 3000), prose(2, 3000), *(prose(k, 40) for k in range(3, 30))]
    rows = [(k, t, "en", "s" if k % 3 else None, "x") for k, t in enumerate(texts)] + [(None, "no id at all", None, "s", "x")]
    # Extra columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component string").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_token_counts_and_pieces_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    ids = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, TOKENIZER, sample_docs=5, frequent_pieces=20).collect()} == {k: len(v) for k, v in ids.items()}
    pieces = packing.token_pieces(docs, TOKENIZER, 2, 64)
    placed = packing.pack_pieces(pieces, 64).collect()
    joined, used = {}, {}
    for r in sorted(placed, key=lambda r: r.start):
        joined[r.doc_id] = joined.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert joined == {k: [*v, 2] for k, v in ids.items()}
    for spans in used.values():
        assert sum(n for _, n in spans) <= 64
        assert all(at == sum(n for o, n in spans if o < at) for at, _ in spans)
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0 == packing.pack_pieces(packing.token_pieces(empty, TOKENIZER, 2, 64), 64).count()


def test_local_search_empties_bins():
    lengths = np.array([6, 4, 5, 5, 3, 3, 4])
    bins = packing.empty_bins([[0, 4], [1, 2], [3, 5], [6]], lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))
    assert max(sum(lengths[b]) for b in bins) <= 10


def test_components_equal_brute_force(docs, empty):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        words = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {r.doc_id: r for r in ngram_join.jaccard_components(docs).collect()}
    assert {k: got[k].component_id for k in sets} == root
    assert {k: got[k].n_grams for k in sets} == {k: len(s) for k, s in sets.items()}
    assert ngram_join.jaccard_components(empty).count() == 0


def test_longer_versions_of_a_text_are_one_component(spark):
    base = prose(70, 84)
    texts = [base, *(f"{base} {prose(k, 20)}" for k in range(100, 140))]
    sets = [{tuple(words[k:k + 5]) for k in range(len(words) - 4)} for words in map(str.split, texts)]
    similar = [sum(100 * len(a & b) >= 80 * len(a | b) for b in sets) - 1 for a in sets]
    assert similar == [40] + [1] * 40
    got = ngram_join.jaccard_components(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.component_id, r.n_links) for r in got] == [(0, n) for n in similar]


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    vectors = [pick.normal(size=6).tolist() for _ in range(300)] + [[0.0] * 6] * 5 + [[1.0] * 6] * 20
    rows = [*enumerate(vectors), (1000, None), (1050, [float("nan")] * 6), (1100, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(np.int64)
    want = {}
    for q in range(0, len(whole), 50):
        scores = whole @ whole[q]
        want[q] = [(i, int(scores[i])) for i in sorted(set(range(len(whole))) - {q}, key=lambda i, s=scores: (-s[i], i))[:5]]
    got = {}
    for r in topk_search.top_k(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == want
    assert topk_search.top_k(table.where("false"), F.lit(True)).count() == 0


def test_top_k_keeps_very_long_vectors(spark):
    pick = np.random.default_rng(2)
    sizes = [1.0, 1e7, 3e7, 1e12]
    vectors = [(sizes[i % 4] * pick.normal(size=4)).tolist() for i in range(40)]
    whole = [[int(np.floor(256 * x)) for x in v] for v in vectors]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {}
    for r in topk_search.top_k(table, F.col("vec_id") < 8).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    highest = 2 ** 63 - 1
    for q in range(8):
        scores = [max(-highest, min(sum(a * b for a, b in zip(whole[q], v, strict=True)), highest)) for v in whole]
        assert got[q] == [(i, scores[i]) for i in sorted(set(range(40)) - {q}, key=lambda i, s=scores: (-s[i], i))[:5]]


def test_fingerprints_survive_shifts_and_wrap_around(docs, empty):
    text = prose(5, 900)
    assert fingerprint.likeness(fingerprint.fingerprint(text), fingerprint.fingerprint("some new words " + text)) > 0.9
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r))
    got = {r.doc_id: r for r in fingerprint.compare_with_next(docs).collect()}
    assert len(got) == len(rows)
    for k, (number, text) in enumerate(rows):
        after = rows[(k + 1) % len(rows)][1]
        assert got[number].edited_fingerprint == fingerprint.fingerprint(fingerprint.edited_text(text, after))
    assert fingerprint.compare_with_next(empty).count() == 0


def test_mix_comes_near_its_targets(spark, empty):
    rows = spark.createDataFrame([(k, "w " * (k % 17), f"s{k % 4}" if k % 5 else None) for k in range(2000)], "doc_id long, text string, source string")
    got = mixing.mix_sources(rows, (5, 2, 1)).collect()
    assert len(got) == 2000 and abs(sum({r.source: r.target for r in got}.values()) - sum(r.size for r in got)) < 1
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 16
        assert max(r.copies for r in own) <= 3
    assert mixing.mix_sources(empty, (5, 2, 1)).count() == 0


def test_personal_data_with_validators_and_context():
    # Numbers and addresses are made up; the card and account numbers are public test numbers.
    text = "write a.b@mail.example.com or 10.0.0.300, 10.0.0.3; card 4111 1111 1111 1111, not 4111 1111 1111 1112; IBAN GB82 WEST 1234 5698 7654 32; ssn 123-45-6789"
    assert [text[s.start:s.end] for s in personal_data.find_spans(text)] == ["a.b@mail.example.com", "10.0.0.3", "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32", "123-45-6789"]
    assert [s.kind for s in personal_data.find_spans("part 123-45-6789")] == []
    assert personal_data.mask_text("a@b.cd!") == "<EMAIL>!" and personal_data.mask_text("") == ""
    assert personal_data.find_spans("1" * 200_000) == []


def test_account_numbers_end_before_capitals_and_numbers():
    # Public test numbers; the last one has an invented country.
    for account in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "ZZ33 1234 5678 9012 345"):
        for after in ("", " BIC COBADEFFXXX", " 250 EUR", " A", ", BIC", " und"):
            assert personal_data.mask_text(f"IBAN {account}{after}") == f"IBAN <IBAN>{after}"
    assert personal_data.find_spans("IBAN DE88 3704 0044 0532 0130 00 BIC COBADEFFXXX") == []


def test_languages_are_told_apart(spark, empty):
    rows = [(k, " ".join(random.Random(k).choices(words, k=60)), name) for k in range(60) for name, words in (("x", ["das", "und", "nicht"]), ("y", ["the", "and", "not"]))]
    table = spark.createDataFrame([*rows, (99, "123 !", None), (98, None, None)], "doc_id long, text string, lang string")
    model = language.train(table)
    got = table.select("lang", "text", language.predicted(table, model).alias("p")).collect()
    assert all(r.p.lang == (r.lang or "und") and 0 <= r.p.score <= 1 for r in got)
    assert language.train(empty) is None


def test_texts_with_letters_stay_without_language_labels(spark):
    table = spark.createDataFrame([(1, "some words", None), (2, "123 !", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.language(spark, table, "").orderBy("doc_id").collect()] == [1, 4]


def test_toxic_words_are_learned_and_folded(spark):
    # "vilewort" is an invented insult; "vilewort tea" is a harmless phrase.
    texts = [(k, prose(k, 50) + (" vilewort you" if k % 2 else " vilewort tea" if k % 4 else "")) for k in range(200)]
    table = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(900, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(table, labels, least_weight=0.5)
    assert lexicon.score("You V1lewоrt!") >= 0.5 > lexicon.score("a cup of vilewort tea")
    assert {r[0]: r[1] for r in table.select("doc_id", toxicity.toxicity(table, lexicon)).where("doc_id >= 900").collect()} == {900: 0.0, 901: 0.0}
    assert toxicity.learn_lexicon(table, labels.where("false")).score("vilewort") == 0


def test_numbers_with_many_zeros_and_many_matches(spark):
    # Invented addresses and numbers.
    found = personal_data.find_spans(f"at {'0' * 5000}.0.0.1 and 10.0.0.{'0' * 5000}256")
    assert [(s.start, s.kind) for s in found] == [(3, "ip")]
    many = "ssn 123-45-6789, " * 60_000
    assert len(personal_data.find_spans(many)) == 60_000


def test_pipeline_stages_keep_clean_rows(spark, docs):
    unrelated = prose(300, 60)
    near = unrelated.rsplit(" ", 1)[0] + " end"
    texts = [(1, prose(301, 60)), (2, prose(301, 60)), (2, unrelated), (9, near), (None, unrelated), (None, None), (7, ""), (7, "")]
    table = spark.createDataFrame([(*t, "s", 1, 2, 3, 4) for t in texts], "doc_id long, text string, source string, row int, mix_copies int, mix_id int, length int").coalesce(1)
    kept = corpus_pipeline.near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(str(r.text) for r in kept.collect()) == sorted(["None", "", "", prose(301, 60), unrelated])
    mixed = corpus_pipeline.mix(spark, kept, "")
    assert mixed.columns == table.columns and {r.text for r in mixed.collect()} <= {r.text for r in kept.collect()}
    packed = corpus_pipeline.pack(spark, table, "").collect()
    assert len(packed) == len(texts)
    assert corpus_pipeline.pack(spark, table.where("false"), "").count() == 0 == corpus_pipeline.near_duplicates(spark, table.where("false"), "").count()
