"""The ping store: nested telemetry documents, read with a declared schema.

The store may be laid out flat or partitioned by ``docType``, ``submissionDate`` and
``appName`` directories. Declaring the schema keeps those partition values as
strings (inference would turn days into integers) and lets Spark prune partition
directories or push the equality filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

ADDON_MAP = T.MapType(S, T.StructType([T.StructField("version", S)]))
EVENTS = T.ArrayType(T.StructType([T.StructField("event", S), T.StructField("object", S)]))

# Fields of payload.payload, in stored order.
INNER_PAYLOAD_FIELDS = [
    ("event", S),
    ("partnerSession", S),
    ("sessionId", S),
    ("subsessionId", S),
    ("contentSearch", S),
    ("uuid", S),
    ("userContextId", L),
    ("clickedContainerTabCount", L),
    ("eventSource", S),
    ("hiddenContainersCount", L),
    ("shownContainersCount", L),
    ("totalContainersCount", L),
    ("totalContainerTabsCount", L),
    ("totalNonContainerTabsCount", L),
]

META = T.StructType(
    [T.StructField(n, S) for n in ("submissionDate", "geoCountry", "normalizedChannel", "os")]
)
ENVIRONMENT = T.StructType(
    [
        T.StructField(
            "settings",
            T.StructType([T.StructField("locale", S), T.StructField("telemetryEnabled", T.BooleanType())]),
        ),
        T.StructField("addons", T.StructType([T.StructField("activeAddons", ADDON_MAP)])),
    ]
)
PAYLOAD = T.StructType(
    [
        T.StructField("test", S),
        T.StructField("events", EVENTS),
        T.StructField("payload", T.StructType([T.StructField(n, t) for n, t in INNER_PAYLOAD_FIELDS])),
    ]
)

PING_SCHEMA = T.StructType(
    [
        T.StructField("documentId", S),
        T.StructField("docType", S),
        T.StructField("submissionDate", S),
        T.StructField("appName", S),
        T.StructField("clientId", S),
        T.StructField("creationDate", S),
        T.StructField("meta", META),
        T.StructField("environment", ENVIRONMENT),
        T.StructField("payload", PAYLOAD),
    ]
)

PARTITION_COLUMNS = ("docType", "submissionDate", "appName")


def read_pings(
    spark: SparkSession,
    root: str,
    doc_type: str | Iterable[str] | None = None,
    day: str | Iterable[str] | None = None,
    app: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Pings of the given document type(s), submission day(s) and application.

    ``None`` leaves a dimension unfiltered. Matching is exact. ``fmt="json"`` reads
    newline-delimited JSON documents with the strict typing of the JSON ingestion;
    lines that are not usable pings are left out.
    """
    if fmt == "json":
        from pingsmith.sources.json_lines import accepted_pings, parse_ping_lines

        pings = accepted_pings(parse_ping_lines(spark.read.text(root), "value"))
    else:
        pings = spark.read.schema(PING_SCHEMA).parquet(root)
    return filter_pings(pings, doc_type, day, app)


def filter_pings(
    df: DataFrame,
    doc_type: str | Iterable[str] | None = None,
    day: str | Iterable[str] | None = None,
    app: str | None = None,
) -> DataFrame:
    """Keep pings of the given scan dimensions; on a partitioned store these prune directories."""
    for name, value in (("docType", doc_type), ("submissionDate", day), ("appName", app)):
        if value is None:
            continue
        if isinstance(value, str):
            df = df.where(F.col(name) == F.lit(value))
        else:
            df = df.where(F.col(name).isin(*list(value)))
    return df


def flat_ping_columns() -> list[Column]:
    """Flattened ping columns, NULL where a parent struct is NULL."""
    inner = F.col("payload.payload")
    cols = [
        F.col("documentId"),
        F.col("docType"),
        F.col("submissionDate"),
        F.col("appName"),
        F.col("clientId"),
        F.col("creationDate"),
        F.col("meta.submissionDate").alias("metaSubmissionDate"),
        F.col("meta.geoCountry").alias("geoCountry"),
        F.col("meta.normalizedChannel").alias("normalizedChannel"),
        F.col("meta.os").alias("os"),
        F.col("environment.settings.locale").alias("locale"),
        F.col("environment.settings.telemetryEnabled").alias("telemetryEnabled"),
        F.col("environment.addons.activeAddons").alias("activeAddons"),
        F.col("payload.test").alias("test"),
        F.col("payload.events").alias("events"),
    ]
    cols += [inner.getField(n).alias(n) for n, _ in INNER_PAYLOAD_FIELDS]
    return cols


FLAT_PING_SCHEMA = T.StructType(
    [
        *[T.StructField(n, S) for n in ("documentId", "docType", "submissionDate", "appName", "clientId")],
        T.StructField("creationDate", S),
        *[T.StructField(n, S) for n in ("metaSubmissionDate", "geoCountry", "normalizedChannel", "os", "locale")],
        T.StructField("telemetryEnabled", T.BooleanType()),
        T.StructField("activeAddons", ADDON_MAP),
        T.StructField("test", S),
        T.StructField("events", EVENTS),
        *[T.StructField(n, t) for n, t in INNER_PAYLOAD_FIELDS],
    ]
)


def flatten_pings(pings: DataFrame) -> DataFrame:
    """One flat row per ping: top-level fields, then meta, environment and payload leaves."""
    return pings.select(*flat_ping_columns())
