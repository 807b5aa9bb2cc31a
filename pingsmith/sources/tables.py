"""Readers for the usage table, the partner search log and the cipher key file."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingsmith.functions.columns import AES_KEY_BYTES, aes_padding_block

S = T.StringType()

SEARCH_ENTRY = T.StructType(
    [T.StructField("engine", S), T.StructField("source", S), T.StructField("count", T.LongType())]
)

USAGE_SCHEMA = T.StructType(
    [
        T.StructField("document_id", S),
        T.StructField("client_id", S),
        T.StructField("submission_date", S),
        T.StructField("normalized_channel", S),
        T.StructField("os", S),
        T.StructField("is_default_browser", T.BooleanType()),
        T.StructField("subsession_length", T.LongType()),
        T.StructField("default_search_engine", S),
        T.StructField("search_counts", T.ArrayType(SEARCH_ENTRY)),
        T.StructField("submission_date_s3", S),
    ]
)

# Columns of the partner's search log, all read as text.
SEARCH_LOG_COLUMNS = (
    "udid",
    "start_time",
    "selection_type",
    "entry_point",
    "final_result_list_backend_result_count",
    "final_result_list_contains_history",
    "selection_query_length",
    "selection_class",
    "selection_element",
    "selection_index",
    "total_signal_count",
    "selection_time",
    "final_result_list_show_time",
    "selection_source",
    "day",
)


# Error conditions Spark raises for a table folder that does not exist yet or holds no files.
MISSING_TABLE_CONDITIONS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_parquet_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in MISSING_TABLE_CONDITIONS:
            return None
        raise


def read_usage(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """The usage table; with ``since``, only partitions whose day is after it in string order."""
    df = spark.read.schema(USAGE_SCHEMA).parquet(root)
    if since is not None:
        df = df.where(F.col("submission_date_s3") > F.lit(since))
    return df


# A text that never occurs in the log, so that only unquoted empty CSV fields read as NULL.
CSV_NULL_MARKER = "\u0000"


def read_search_log(spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool = True) -> DataFrame:
    """The partner search log with every column as text, bound by column name.

    A CSV with a header is read without type inference, keeping surrounding spaces,
    quoted line breaks and the difference between an empty quoted field ("" reads as
    empty text) and an empty unquoted one (NULL). A Parquet copy is read as is.
    With ``multi_line=False`` a quoted text must not span lines; Spark then splits large
    files among tasks instead of giving each file to one.
    Columns are selected by name, because a declared CSV schema would bind by position.
    """
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL_MARKER)
            .csv(path)
        )
    else:
        raw = spark.read.parquet(path)
    present = set(raw.columns)
    cols = [
        (F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in SEARCH_LOG_COLUMNS
    ]
    return raw.select(*cols)


def read_key_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the key file as (line_no, value).

    A Parquet copy already carries line numbers; a text file is numbered in read order.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select(F.col("line_no").cast("bigint"), F.col("value").cast("string"))
    text = spark.read.text(path)
    return text.select((F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value"))


def key_row(key_lines: DataFrame) -> DataFrame:
    """A one-row DataFrame holding the key (the first line) as ``aes_key``, and ``aes_pad``,
    the key's encryption of empty input, used to decrypt NUL-padded ciphertext.

    It has one row by construction, so it is safe to broadcast to every task; the key
    then reaches the decryption as a column and never appears in a query plan.
    """
    first = key_lines.orderBy("line_no").limit(1).select(F.col("value").alias("aes_key"))
    return first.select("aes_key", aes_padding_block(F.col("aes_key")).alias("aes_pad"))


def key_check(key_lines: DataFrame) -> DataFrame:
    """One row: number of lines, byte length of the first line and whether it is a usable AES key."""
    stats = key_lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min_by(F.octet_length("value"), F.col("line_no")).cast("bigint").alias("key_bytes"),
    )
    return stats.select(
        "lines",
        "key_bytes",
        F.coalesce(F.col("key_bytes").isin(*AES_KEY_BYTES), F.lit(False)).alias("usable"),
    )


class UnusableKeyError(ValueError):
    """Raised when the key file does not hold a usable AES key."""


def require_usable_key(key_lines: DataFrame) -> DataFrame:
    """Check the key length before any decrypting job reads data; return the key row.

    Only the key's byte length reaches the driver, never its text.
    """
    row = key_check(key_lines).first()
    if row is None or not row["usable"]:
        size = None if row is None else row["key_bytes"]
        raise UnusableKeyError(
            f"the first key line is not a 16, 24 or 32-byte AES key (got {size} bytes)"
        )
    return key_row(key_lines)


def with_key(df: DataFrame, key: DataFrame) -> DataFrame:
    """Attach the one-row key (``aes_key``, ``aes_pad``) to every row of ``df``.

    Both come from one scalar subquery over the one-row key: Spark evaluates it once
    and hands the value to every task, with no join and no shuffle of ``df``; the plan
    shows only the subquery, never the key text.
    """
    both = key.select(F.struct("aes_key", "aes_pad").alias("k")).limit(1).scalar()
    return df.withColumns({"aes_key": both.getField("aes_key"), "aes_pad": both.getField("aes_pad")})
