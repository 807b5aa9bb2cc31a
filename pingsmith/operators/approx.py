"""Approximate aggregates: mergeable sketches evaluated inside Spark's aggregation.

Distinct counts use Spark's HLL sketch aggregate (``hll_sketch_agg``). With
``lg_k = 16`` its relative standard error is about 0.4%, and below a few thousand
distinct values it still holds the exact set of hashed values, so small groups are
counted exactly. Quantiles use ``percentile_approx`` (Greenwald-Khanna), whose rank
error is 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingsmith.functions import columns as C
from pingsmith.operators.rollup import search_sums

HLL_LG_K = 16
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def approx_distinct(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, as a double.

    The sketch ignores empty strings, so every value is prefixed with one fixed
    character first: the empty string then counts like any other value, and NULL
    stays NULL (not counted).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), c.cast("string")), lg_k)).cast("double")


def approx_distinct_clients_daily(pings: DataFrame) -> DataFrame:
    """Estimated distinct clients per (submission day, document type)."""
    return pings.groupBy(
        F.col("submissionDate").alias("submission_date"), F.col("docType").alias("doc_type")
    ).agg(approx_distinct(F.col("clientId")).alias("clients_estimate"))


def approx_session_hours_quantiles(usage: DataFrame) -> DataFrame:
    """Per release channel: value count and approximate 50th, 90th and 99th percentile of subsession hours."""
    hours = (F.col("subsession_length") / F.lit(3600.0)).alias("h")
    rows = usage.where(F.col("subsession_length").isNotNull()).select(
        F.col("normalized_channel").alias("channel"), hours
    )
    agg = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("h", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select("channel", "n", *[F.col("q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)])


def approx_top_engines(usage: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Engines holding at least ``min_share`` of all searches.

    The per-engine totals come from one scan with map-side partial aggregation, so
    the shuffle carries at most (tasks x distinct engines) rows; the totals are
    therefore exact, well inside the allowed error.
    """
    per_engine = (
        search_sums(usage.select("search_counts"), [])
        .where(F.col("engine").isNotNull())
        .groupBy("engine")
        .agg(F.sum("searches").alias("searches"))
    )
    total = per_engine.agg(F.sum("searches")).scalar()
    return per_engine.where(F.col("searches") >= total * F.lit(min_share)).select(
        "engine",
        F.col("searches").cast("double").alias("searches_estimate"),
        C.ratio(F.col("searches"), total).alias("share_estimate"),
    )


def approx_distinct_partner_ids(experiment_rows: DataFrame) -> DataFrame:
    """Estimated distinct non-empty partner client IDs per submission day."""
    ok = F.when(F.length("partner_client_id") > 0, F.col("partner_client_id"))
    return experiment_rows.groupBy("day").agg(approx_distinct(ok).alias("partners_estimate"))
