"""The ledger as a double-entry journal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

UNCATEGORISED = "Uncategorised"


def journal_postings(ledger: DataFrame) -> DataFrame:
    """Two postings for every ledger row: the bank's side, then the category's.

    Their amounts sum to zero.  Rows without a date or an amount have no
    postings (see ``unposted_rows``).
    """
    bank = F.concat(F.coalesce("account_name_parent", F.lit("")), F.lit(":"), F.coalesce("account_name", F.lit("")))
    category = F.when(F.col("txn_cat") != "", F.col("txn_cat")).otherwise(UNCATEGORISED)
    postings = F.array(
        F.struct(F.lit(1).alias("posting_no"), bank.alias("account"), (-F.col("txn_amount")).cast(MONEY).alias("amount")),
        F.struct(F.lit(2).alias("posting_no"), category.alias("account"), F.col("txn_amount").cast(MONEY).alias("amount")))
    return (ledger.where("txn_date is not null and txn_amount is not null")
            .select("txn_id", "txn_date", "txn_name", F.inline(postings))
            .select("txn_id", "posting_no", "txn_date", "txn_name", "account", "amount"))


def unposted_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that the journal leaves out: they lack a date or an amount."""
    return ledger.where("txn_date is null or txn_amount is null")


def journal_text(postings: DataFrame) -> DataFrame:
    """The journal as text, one value per entry, ordered by date and transaction id.

    An entry is a line with date and name, then an indented line for each
    posting.  Line breaks inside names become blanks.
    """
    def one_line(text: str):
        return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\r\n]+", " ")

    line = F.concat(F.lit("    "), one_line("account"), F.lit("    "), F.col("amount").cast("string"))
    entries = postings.groupBy("txn_date", "txn_id").agg(
        F.first("txn_name").alias("txn_name"),
        F.sort_array(F.collect_list(F.struct("posting_no", line.alias("line")))).alias("lines"))
    head = F.concat_ws(" ", F.date_format("txn_date", "yyyy-MM-dd"), one_line("txn_name"))
    return (entries.orderBy("txn_date", "txn_id")
            .select(F.concat_ws("\n", head, F.col("lines.line"), F.lit("")).alias("value")))
