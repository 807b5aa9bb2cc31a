"""Models over the study data: usage segments (k-means) and uninstall risk (boosted trees), trained with Spark ML.

Features are built with DataFrame aggregations; training and scoring run in Spark
ML's distributed estimators, so nothing is collected but the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingsmith.functions import columns as C
from pingsmith.operators.sampling import hold_out
from pingsmith.session import work_root

SEGMENT_FEATURES = ("log_hours", "log_searches", "default_share", "active_days", "hours_per_day")


def client_usage_features(profile: DataFrame) -> DataFrame:
    """Per profiled client: hours, searches, default-browser share and activity."""
    searches = F.aggregate(
        F.map_values("search_counts"), F.lit(0).cast("decimal(38,0)"), lambda a, v: a + v.cast("decimal(38,0)")
    )
    agg = profile.groupBy("client_id").agg(
        F.coalesce(F.sum("session_hours"), F.lit(0.0)).alias("hours"),
        F.coalesce(F.sum(searches), F.lit(0)).cast("double").alias("searches"),
        F.avg(F.col("is_default_browser").cast("double")).alias("default_share"),
        F.count("session_hours").cast("double").alias("active_days"),
    )
    return agg.select(
        "client_id",
        "hours",
        "searches",
        F.coalesce("default_share", F.lit(0.5)).alias("default_share"),
        "active_days",
        F.log1p(F.greatest(F.col("hours"), F.lit(0.0))).alias("log_hours"),
        F.log1p(F.greatest(F.col("searches"), F.lit(0.0))).alias("log_searches"),
        F.coalesce(C.ratio(F.col("hours"), F.col("active_days")), F.lit(0.0)).alias("hours_per_day"),
    )


def client_usage_segments(profile: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means usage segments over standardised client features, named by their centres.

    A segment is named after its centre: 'inactive' (no usage days), 'searcher'
    (most searches), 'heavy' (most hours among the rest) and 'light' otherwise.
    """
    # The estimators pass over their input many times: materialise the features once in
    # the shared checkpoint folder so each pass reads them instead of re-running the profile.
    work_root(profile.sparkSession)
    feats = client_usage_features(profile).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(feats)
    scored = model.transform(feats)
    centres = scored.groupBy("segment").agg(
        F.avg("hours").alias("c_hours"), F.avg("searches").alias("c_searches"), F.avg("active_days").alias("c_days")
    )
    by_search = F.row_number().over(_rank_window("c_searches"))
    by_hours = F.row_number().over(_rank_window("c_hours"))
    named = centres.withColumn("r_search", by_search).withColumn("r_hours", by_hours).select(
        "segment",
        F.when(F.col("c_days") == 0, "inactive")
        .when(F.col("r_search") == 1, "searcher")
        .when(F.col("r_hours") <= 2, "heavy")
        .otherwise("light")
        .alias("segment_name"),
    )
    # centres has k rows.
    return scored.join(F.broadcast(named), "segment").select(
        "client_id",
        F.col("segment").cast("int").alias("segment"),
        "segment_name",
        "hours",
        "searches",
        "default_share",
        "active_days",
    )


def _rank_window(col: str):
    from pyspark.sql import Window

    # One row per segment: a k-row window.
    return Window.orderBy(F.col(col).desc(), F.col("segment"))


UNINSTALL_FEATURES = (
    "week_rows",
    "week_days",
    "week_hours",
    "week_searches",
    "week_default_share",
    "week_negative_rows",
    "week_last_offset",
    "week_late_days",
    "week_late_hours",
    "enrol_rows",
    "enrol_days",
    "enrol_span_days",
    "has_addon_share",
    "telemetry_share",
)


def uninstall_features(cohort: DataFrame, usage: DataFrame, enrolment_rows: DataFrame, experiment_rows: DataFrame) -> DataFrame:
    """Label and first-week features per cohort client with a valid first day.

    Usage features read only days first_day..first_day+6; enrolment features read
    the client's enrolment rows; experiment events give only the label.
    """
    pop = cohort.select("client_id", "first_day", C.parse_day(F.col("first_day")).alias("d0")).where(
        F.col("d0").isNotNull()
    )
    searches = F.aggregate(
        C.search_entries(F.col("search_counts")),
        F.lit(0).cast("decimal(38,0)"),
        lambda a, e: a + e.getField("count").cast("decimal(38,0)"),
    )
    # One row per (client, usage day) before the join, so a very active client adds
    # one row per day rather than every usage row.
    daily = (
        usage.where(F.col("client_id").isNotNull())
        .groupBy("client_id", C.parse_day(F.col("submission_date_s3")).alias("d"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            C.exact_sum(F.coalesce("subsession_length", F.lit(0))).alias("seconds"),
            F.sum(searches).alias("searches"),
            F.sum(F.col("is_default_browser").cast("int")).alias("default_true"),
            F.count("is_default_browser").alias("default_known"),
            F.count_if(F.col("subsession_length") < 0).alias("negative"),
        )
    )
    offset = F.datediff("d", "d0")
    late = offset >= 4
    week = (
        daily.join(pop, "client_id")
        .where((offset >= 0) & (offset <= 6))
        .groupBy("client_id")
        .agg(
            F.sum("rows").cast("double").alias("week_rows"),
            F.count(F.lit(1)).cast("double").alias("week_days"),
            C.hours_from_seconds(F.sum("seconds")).alias("week_hours"),
            F.sum("searches").cast("double").alias("week_searches"),
            C.ratio(F.sum("default_true"), F.sum("default_known")).alias("week_default_share"),
            F.sum("negative").cast("double").alias("week_negative_rows"),
            F.max(offset).cast("double").alias("week_last_offset"),
            F.count_if(late).cast("double").alias("week_late_days"),
            C.hours_from_seconds(F.sum(F.when(late, F.col("seconds")).otherwise(F.lit(0)))).alias("week_late_hours"),
        )
    )
    enrol = (
        enrolment_rows.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("enrol_rows"),
            F.count_distinct("day").cast("double").alias("enrol_days"),
            F.datediff(F.max(C.parse_day(F.col("day"))), F.min(C.parse_day(F.col("day")))).cast("double").alias("enrol_span_days"),
            F.avg(F.col("has_addon").cast("double")).alias("has_addon_share"),
            F.avg(F.col("telemetry_enabled").cast("double")).alias("telemetry_share"),
        )
    )
    labels = (
        experiment_rows.where(F.col("event") == F.lit("addonUninstalled"))
        .select("client_id")
        .distinct()
        .withColumn("label", F.lit(1))
    )
    rows = pop.join(week, "client_id", "left").join(enrol, "client_id", "left").join(labels, "client_id", "left")
    return rows.select(
        "client_id",
        F.coalesce("label", F.lit(0)).cast("int").alias("label"),
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in UNINSTALL_FEATURES],
    )


def train_uninstall_model(features: DataFrame, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit shallow gradient-boosted trees on the training split (about 70% of clients,
    chosen by a hash of the client ID); return the model and every client scored with
    its split."""
    work_root(features.sparkSession)
    rows = features.withColumn("split", F.when(hold_out(F.col("client_id")), "test").otherwise("train")).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(UNINSTALL_FEATURES), outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxDepth=2, maxIter=60, stepSize=0.05, seed=seed),
        ]
    )
    model = pipeline.fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows).select(
        "client_id", "split", "label", vector_to_array("probability")[1].alias("score")
    )
    return model, scored


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of score against label over the test split."""
    test = scored.where(F.col("split") == "test").select(F.col("score").alias("rawPrediction"), F.col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)


def save_model(model: PipelineModel, path: str, scored: DataFrame | None = None) -> None:
    """Store the fitted pipeline at a new path, with its feature list and, given the
    scored clients, the held-out area under the ROC curve (``{path}/report``)."""
    model.write().save(f"{path}/model")
    auc = held_out_auc(scored) if scored is not None else None
    spark = SparkSession.getActiveSession()
    report = spark.createDataFrame(
        [(list(UNINSTALL_FEATURES), auc)], "features array<string>, held_out_auc double"
    )
    report.coalesce(1).write.json(f"{path}/report")
