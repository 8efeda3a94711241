"""Category prediction: a vote of the k labelled names nearest by edit distance.

For each uncategorised ledger row, every label is ranked by the edit
distance between the two names, then by label order; the first ``k`` labels
vote with their non-null categories, the most frequent wins and a tie goes
to the smallest string.

Equal names get equal predictions, so distinct names are compared with
distinct names (``operators/nearest.py``).  Any name that contributes to a
query's top ``k`` labels also has its first row there, so the ``k`` best names
by ``(distance, first position)`` are found first, then expanded to their
first ``k`` rows, ranked by ``(distance, position)`` and voted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.merge import first_per_key
from ledgerline.operators.nearest import nearest_names
from ledgerline.operators.ordering import with_positions
from ledgerline.session import checkpoint_root

K_NEAREST = 10
# The approximate prediction compares no names more than this many edits apart.
APPROX_EDITS = 20


def label_order(seed_labels: DataFrame, learned_labels: DataFrame) -> DataFrame:
    """All labels with their zero-based position in label order.

    Seed labels keep their own positions (their ids are those positions);
    learned labels follow in ascending binary ``txn_id`` order.
    """
    seed = seed_labels.select(F.col("txn_id").cast("bigint").alias("label_pos"),
                              F.col("txn_name").alias("label_name"),
                              F.col("txn_cat").alias("label_cat"))
    n_seed = seed_labels.count()
    learned = with_positions(learned_labels, [F.col("txn_id")], name="__p", start=n_seed)
    learned = learned.select(F.col("__p").cast("bigint").alias("label_pos"),
                             F.col("txn_name").alias("label_name"),
                             F.col("txn_cat").alias("label_cat"))
    return seed.unionByName(learned)


def query_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows waiting for a prediction: empty category, not confirmed."""
    return ledger.where((F.col("txn_cat") == "") & (F.col("txn_cat_flag") == F.lit(False)))


def nearest_labels(query_names: DataFrame, labels: DataFrame, k: int = K_NEAREST, within: int | None = None) -> DataFrame:
    """The ``k`` nearest labels of each query name with rank and distance.

    ``within`` leaves out labels more than that many edits away.
    """
    checkpoint_root(labels.sparkSession)
    ranked_labels = labels.where(F.col("label_name").isNotNull()).checkpoint()  # read by name, then by row
    first_rows = (ranked_labels.withColumn("__r", F.row_number().over(
                      Window.partitionBy("label_name").orderBy("label_pos")))
                  .where(F.col("__r") <= k).drop("__r"))
    names = ranked_labels.groupBy("label_name").agg(F.min("label_pos").alias("first_pos"), F.count(F.lit(1)).alias("weight"))
    rows = nearest_names(query_names, names, k, within).join(first_rows, "label_name")
    ranked = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("qname").orderBy("distance", "label_pos")))
    return ranked.where(F.col("rank") <= k).select(
        F.col("qname").alias("txn_name"), F.col("rank").cast("int"), "label_pos",
        "label_name", "label_cat", F.col("distance").cast("int"))


def vote(nearest: DataFrame) -> DataFrame:
    """The most frequent non-null category per name; a tie goes to the smallest string."""
    counts = (nearest.where(F.col("label_cat").isNotNull()).groupBy("txn_name", "label_cat")
              .agg(F.count(F.lit(1)).alias("votes")))
    best = first_per_key(counts, ["txn_name"], [F.col("votes").desc(), F.col("label_cat").asc()])
    return best.select("txn_name", F.col("label_cat").alias("txn_cat"))


def predict_categories(ledger: DataFrame, labels: DataFrame, k: int = K_NEAREST, within: int | None = None) -> DataFrame:
    """``txn_id, txn_cat`` for every row waiting for a prediction (null when none)."""
    queries = query_rows(ledger).select("txn_id", "txn_name")
    names = queries.select(F.col("txn_name").alias("qname"))
    winners = vote(nearest_labels(names, labels, k, within))
    return queries.join(winners, "txn_name", "left").select("txn_id", "txn_cat")


def predict_categories_blocked(ledger: DataFrame, labels: DataFrame, k: int = K_NEAREST) -> DataFrame:
    """Approximate prediction: labels more than ``APPROX_EDITS`` edits away have no vote.

    A name with ``k`` labels nearer than that gets exactly the exact
    prediction, one with fewer the vote of those it has, one with none null.
    """
    return predict_categories(ledger, labels, k, APPROX_EDITS)


def prediction_quality(labels: DataFrame, first_learned: int, k: int = K_NEAREST) -> DataFrame:
    """Confirmed against predicted categories, each row predicted without its own label.

    Labels from position ``first_learned`` on are the confirmed rows.  A
    name's ``k + 1`` nearest labels hold the vote of each of its rows: without
    the row's own label if that is among them, else without the last one.
    So votes are counted per name and label left out, not per row.
    """
    confirmed = labels.where(F.col("label_pos") >= first_learned).where("label_name is not null and label_cat is not null")
    nearest = nearest_labels(confirmed.select(F.col("label_name").alias("qname")), labels, k + 1).checkpoint()
    own = nearest.where("txn_name = label_name").select("txn_name", F.col("label_pos").alias("left_out"))
    without = own.unionByName(nearest.select("txn_name").distinct().withColumn("left_out", F.lit(-1).cast("long")))
    voters = (without.join(nearest, "txn_name").where("label_pos != left_out")
              .withColumn("__r", F.row_number().over(Window.partitionBy("txn_name", "left_out").orderBy("rank")))
              .where(F.col("__r") <= k))
    counts = voters.where("label_cat is not null").groupBy("txn_name", "left_out", "label_cat").agg(F.count(F.lit(1)).alias("votes"))
    winners = first_per_key(counts, ["txn_name", "left_out"], [F.col("votes").desc(), F.col("label_cat").asc()])
    rows = (confirmed.select(F.col("label_name").alias("txn_name"), "label_pos", F.col("label_cat").alias("txn_cat"))
            .join(own.select(F.col("left_out").alias("label_pos"), "left_out"), "label_pos", "left")
            .groupBy("txn_name", "txn_cat", F.coalesce("left_out", F.lit(-1).cast("long")).alias("left_out"))
            .agg(F.count(F.lit(1)).alias("rows")))
    return (rows.join(winners.select("txn_name", "left_out", F.col("label_cat").alias("predicted_cat")), ["txn_name", "left_out"], "left")
            .groupBy("txn_cat", "predicted_cat").agg(F.sum("rows").alias("txn_count")))
