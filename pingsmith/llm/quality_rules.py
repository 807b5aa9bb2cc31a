"""Text quality rules: a table of thresholds compiled into one Spark projection.

``RULES`` names a measure of a text with the lowest and highest value that a good text may
have. The measures and the verdict are column expressions, so a corpus is judged in one
pass over its texts, without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The most frequent function words of the languages that the rules are meant for.
STOP_WORDS = (
    "the of and to in a is that it for was with on as are by this from or an "  # English
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "  # German
    "de la le et les des en un du une que est pour qui dans par plus pas au sur "  # French
    "el los las y del se por con para su al lo como más o pero sus no si sobre"  # Spanish
).split()

# (measure, lowest, highest); None leaves a side open.
RULES = (
    ("n_words", MIN_WORDS, None),
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.5),
)

_WHITE = r"[\x20\x09-\x0D]+"


def _duplicate_windows(windows: Column) -> Column:
    """Sorted positions of the values of ``windows`` (hashes) that occur twice or more."""
    by_value = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        same_as_before = lambda p, k: (k > 0) & (F.get(pairs, k - 1)["h"] == p["h"])
        same_as_next = lambda p, k: F.coalesce(F.get(pairs, k + 1)["h"] == p["h"], F.lit(False))
        return F.filter(pairs, lambda p, k: same_as_before(p, k) | same_as_next(p, k))["i"]

    # A one-element transform names the sorted array, so that it is computed once.
    return F.sort_array(F.element_at(F.transform(F.array(by_value), repeated), 1))


def _covered(starts: Column, width: int) -> Column:
    """How many positions the windows of ``width`` positions at the sorted ``starts`` cover."""
    step = lambda done, s: F.struct(
        (done["n"] + F.least(F.lit(width), s + width - done["end"])).alias("n"), (s + width).alias("end")
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(starts, start, step, lambda done: done["n"])


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use; a null text has no words."""
    body = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(body, _WHITE), "")
    with_words = docs.withColumn("_text", body).withColumn("_words", words).withColumn("n_words", F.size("_words").cast("long"))
    hashed = with_words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.when(
        F.col("n_words") >= 3,
        F.transform(
            F.slice("_hashes", F.lit(3), F.greatest(F.size("_hashes") - 2, F.lit(0))),
            lambda h, i: F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1), h),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        hashed.withColumn("_windows", windows)
        .withColumn("_lines", lines)
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]+", ""))).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn(
            "n_repeat_words",
            # Most of the work is only done where some window does repeat.
            F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0))
            .otherwise(_covered(_duplicate_windows(F.col("_windows")), 3))
            .cast("long"),
        )
        .withColumn("n_stop_words", F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long"))
        .drop("_text", "_words", "_hashes", "_windows", "_lines")
    )


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


MEASURES = {
    "n_words": F.col,
    "mean_word_chars": lambda _: _ratio("word_chars", "n_words"),
    "symbols_per_word": lambda _: _ratio("n_symbols", "n_words"),
    "stop_word_ratio": lambda _: _ratio("n_stop_words", "n_words"),
    "duplicate_line_ratio": lambda _: _ratio("n_dup_lines", "n_lines"),
}


def passes(rules=RULES) -> Column:
    """Whether a row of ``measured`` keeps every rule of the table."""
    kept = []
    for name, low, high in rules:
        value = MEASURES[name](name)
        kept += [value >= low] * (low is not None) + [value <= high] * (high is not None)
    return reduce(Column.__and__, kept, F.lit(True))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality counts, a base verdict on length and repetition, and the rules' verdict."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & passes()).alias("kept"),
    )
