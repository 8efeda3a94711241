"""Category prediction against a brute-force version that scores every pair."""

import os
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import nearest
from ledgerline.operators.edit_distance import Names, distances, least_distances
from ledgerline.plans import categorize as C
from ledgerline.sources.tables import Inputs


def brute_force_nearest(query_names, labels, k=10):
    """Every query name against every label row, ranked by (distance, position)."""
    pairs = query_names.distinct().crossJoin(labels.where(F.col("label_name").isNotNull()))
    pairs = pairs.withColumn("distance", F.levenshtein("qname", "label_name"))
    w = Window.partitionBy("qname").orderBy("distance", "label_pos")
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("qname").alias("txn_name"), "rank", "label_pos", "label_name", "label_cat",
                    "distance"))


def _inputs(spark, data_root, folder="sf0.001"):
    x = Inputs(spark, os.path.join(data_root, folder))
    ledger = jobs.reviewed_ledger(x).checkpoint()
    labels = jobs.all_labels(x, ledger).checkpoint()
    return ledger, labels


def test_nearest_labels_equal_brute_force(spark, data_root):
    ledger, labels = _inputs(spark, data_root)
    names = C.query_rows(ledger).select(F.col("txn_name").alias("qname")).where("qname is not null")
    got = sorted(tuple(r) for r in C.nearest_labels(names, labels).collect())
    expected = sorted(tuple(r) for r in brute_force_nearest(names, labels).collect())
    assert got == expected


def test_predictions_equal_brute_force_vote(spark, data_root):
    for folder in ("sf0.001", "odd"):
        ledger, labels = _inputs(spark, data_root, folder)
        names = C.query_rows(ledger).select(F.col("txn_name").alias("qname")).where("qname is not null")
        votes = C.vote(brute_force_nearest(names, labels))
        queries = C.query_rows(ledger).select("txn_id", "txn_name")
        expected = queries.join(votes, "txn_name", "left").select("txn_id", "txn_cat")
        got = C.predict_categories(ledger, labels)
        assert sorted(got.collect()) == sorted(expected.collect()), folder
        assert got.count() == queries.count()


def test_names_of_unlike_lengths_and_ties(spark):
    """Empty, long and repeated names, names without a word in common, and fewer labels than wanted."""
    names = ["", "a", "zz top", "ZZ TOP", "café 12", "x" * 300, "日本 store", "  zz  top ", "b" * 40]
    queries = spark.createDataFrame([(n,) for n in [*names, None, "a"]], "qname string")
    for count in (3, 40):
        labels = spark.createDataFrame(
            [(i, (names + ["zz tap", "q", "x" * 290, None])[i % 13] + str(i % 5) if i % 13 != 12 else None, f"c{i % 3}")
             for i in range(count)], "label_pos long, label_name string, label_cat string")
        got = sorted(tuple(r) for r in C.nearest_labels(queries, labels).collect())
        expected = sorted(tuple(r) for r in brute_force_nearest(queries.where("qname is not null"), labels).collect())
        assert got == expected


def test_distances_of_many_pairs_equal_spark(spark):
    """Names around the 64 characters that one number holds, and much longer ones."""
    rng = random.Random(3)
    names = ["".join(rng.choice("ab é日#") for _ in range(n)) for n in (0, 1, 7, 40, 63, 64, 65, 127, 128, 129, 300) for _ in range(3)]
    pairs = [(i, j) for i in range(len(names)) for j in range(len(names))]
    rows = spark.createDataFrame([(i, j, names[i], names[j]) for i, j in pairs], "i int, j int, a string, b string")
    expected = [r.d for r in rows.select("i", "j", F.levenshtein("a", "b").alias("d")).orderBy("i", "j").collect()]
    coded = Names.of(names)
    left, right = np.array(pairs).T
    assert distances(coded, coded, left, right).tolist() == expected
    signatures = coded.signatures()
    sizes = np.bitwise_count(signatures).sum(axis=0).astype(np.int16)
    least = np.concatenate([least_distances(signatures[:, i], coded.lengths[i], signatures, sizes, coded) for i in range(len(names))])
    assert (least <= expected).all()


def test_nearest_labels_over_many_blocks(spark, monkeypatch):
    """Blocks of a few names find the same labels as one block does, ties included."""
    monkeypatch.setattr(nearest, "NAMES", 20)
    monkeypatch.setattr(nearest, "LABELS", 30)
    rng = random.Random(5)
    names = ["".join(rng.choice("abc ") for _ in range(rng.choice([2, 5, 9, 14, 30, 90]))) for _ in range(300)]
    queries = spark.createDataFrame([(n,) for n in names[:120]], "qname string")
    labels = spark.createDataFrame([(i, n, "c") for i, n in enumerate(names[80:])], "label_pos long, label_name string, label_cat string")
    got = sorted(tuple(r) for r in C.nearest_labels(queries, labels).collect())
    assert got == sorted(tuple(r) for r in brute_force_nearest(queries, labels).collect())


def test_names_meet_only_labels_within_their_limit(spark, monkeypatch):
    """One name with a wide limit does not send the names beside it to all labels."""
    monkeypatch.setattr(nearest, "NAMES", 1000)
    monkeypatch.setattr(nearest, "LABELS", 20)
    met, meet = [], nearest._meet
    monkeypatch.setattr(nearest, "_meet", lambda asked, *args, **kwargs: met.append(asked) or meet(asked, *args, **kwargs))
    # Made-up names: ten labels are one edit from each common name, and "zz..." is far from all.
    common = [chr(97 + i) * (10 + 5 * i) for i in range(10)]
    queries = spark.createDataFrame([(n,) for n in [*common, "z" * 30]], "qname string")
    labels = spark.createDataFrame([(n + x, i) for n in common for i, x in enumerate("0123456789")], "label_name string, first_pos long")
    found = nearest.nearest_names(queries, labels, 10)
    assert found.where("distance = 1").count() == 100
    assert found.where("qname like 'z%'").count() == 10
    blocks = {r.qname[0]: r["count"] for r in met[1].groupBy("qname").count().collect()}
    assert blocks["a"] < blocks["z"]


def test_labels_behind_enough_nearer_rows_are_left_out(spark):
    """A label that stands for many rows sets a name's limit alone, also where others share its beginning or length."""
    queries = spark.createDataFrame([("corner shop 1",), ("bakery",)], "qname string")
    labels = spark.createDataFrame([("corner shop 2", 5, 10), ("corner shop 34", 1, 1), ("station shop", 2, 1), ("bakers", 3, 9), ("bike repair", 4, 1)],
                                   "label_name string, first_pos long, weight long")
    found = sorted((r.qname, r.label_name, r.distance) for r in nearest.nearest_names(queries, labels, 10).collect())
    assert found == [("bakery", "bakers", 1), ("bakery", "bike repair", 7), ("corner shop 1", "corner shop 2", 1)]


def test_quality_leaves_out_the_row_itself(spark):
    # Made-up labels: two seed rows, then confirmed rows of which two share a name.
    labels = spark.createDataFrame(
        [(0, "shop a", "food"), (1, "bank", "fees"), (2, "shop b", "toys"), (3, "shop b", "food"), (4, "bank", None), (5, None, "food")],
        "label_pos long, label_name string, label_cat string")
    got = sorted(map(tuple, C.prediction_quality(labels, 2, k=1).collect()))
    # Each "shop b" row is predicted from the other one.
    assert got == [("food", "toys", 1), ("toys", "food", 1)]


def test_blocked_prediction_agrees_with_exact(spark, data_root):
    ledger, labels = _inputs(spark, data_root, "sf0.01")
    exact = {r.txn_id: r.txn_cat for r in C.predict_categories(ledger, labels).collect()}
    approx = {r.txn_id: r.txn_cat for r in C.predict_categories_blocked(ledger, labels).collect()}
    assert set(approx) == set(exact)
    same = sum(1 for t in exact if exact[t] == approx[t])
    assert same >= 0.95 * len(exact)
    cats = {r.label_cat for r in labels.select("label_cat").distinct().collect()}
    assert all(c in cats for c in approx.values() if c is not None)
