"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of that input.

    Declaring the schema keeps the nested feed structs typed and lets
    Catalyst prune columns and push filters into the Parquet scan.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Inputs:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_input(self.spark, self.data_dir, name)


def read_table_dir(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Stack the Parquet files below a folder whose files may differ in columns.

    Columns are aligned by name and missing ones are null.  They are those of
    ``schema`` or, without one, all that any file has.  Only ``*.parquet``
    files are read, so stray system files are skipped.
    """
    reader = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    reader = reader.option("mergeSchema", "true") if schema is None else reader.schema(schema)
    return reader.parquet(path)


def read_folder_lines(spark: SparkSession, path: str, files: str = "*.csv") -> DataFrame:
    """Lines of the text files in the account folders below ``path``.

    Returns ``account`` (the folder's name), ``file_name``, ``line_no`` from 0
    and ``line``.  ``files`` is a pattern of file names; other files are
    ignored.  A file is read by one task, so that its lines keep their numbers.
    """
    texts = spark.read.text(path, wholetext=True, pathGlobFilter=files, recursiveFileLookup=True)
    # Paths are encoded as in a URL, where a plus sign stands for itself.
    parts = F.split(F.col("_metadata.file_path"), "/")
    name = lambda back: F.url_decode(F.replace(F.element_at(parts, -back), F.lit("+"), F.lit("%2B")))
    return (texts.select(name(2).alias("account"), name(1).alias("file_name"), F.posexplode(F.split("value", "\n")).alias("line_no", "line")))


def read_text_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read hand-kept CSV files with a header, every column as text.

    CSV schemas bind by position even with a header, so nothing is typed at
    the read: columns are selected by header name (missing ones become null
    text, extra ones pass through when ``columns`` is None) and typed later
    with the ``try_*`` parsers.
    """
    df = (spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"')
          .option("pathGlobFilter", "*.csv").csv(path))
    if columns is None:
        return df
    return df.select(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c in columns])


def manual_entries_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hand-typed transaction entries from CSV, in the layout the jobs read.

    ``entry_id`` numbers the rows in file order (the files are read in name
    order, rows in file order), so the lowest entry of an id is its first.
    """
    from ledgerline.operators.ordering import with_positions
    from ledgerline.schemas import MANUAL_ENTRIES

    text_cols = [f.name for f in MANUAL_ENTRIES.fields if f.name != "entry_id"]
    df = read_text_csv(spark, path, text_cols)
    df = df.withColumn("__file", F.input_file_name()).withColumn("__row", F.monotonically_increasing_id())
    numbered = with_positions(df, [F.col("__file"), F.col("__row")], name="entry_id", start=0)
    return numbered.select(F.col("entry_id").cast("bigint"), *text_cols)
