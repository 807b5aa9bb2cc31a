"""Parsing landed newline-delimited JSON pings with the declared ping schema.

Each line is parsed once into Spark's VARIANT type; every declared leaf is then
taken only when its JSON type matches (strings from strings, bigints from
integers in 64-bit range, booleans from true/false, the add-on map from an
object), also inside arrays and maps. A mismatched or absent value is NULL for that
leaf alone. A line is accepted when it is one JSON object, with nothing after it, whose
four store dimensions are non-empty strings; every other line is rejected with a reason
and kept unchanged. Of a key that an object repeats, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingsmith.sources.pings import ADDON_MAP, EVENTS, INNER_PAYLOAD_FIELDS, PING_SCHEMA

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
REQUIRED = ("documentId", "docType", "submissionDate", "appName")


def _leaf(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(_leaf(v, path))


def typed(v: Column, path: str, dtype: T.DataType) -> Column:
    """The value at a JSON path when its JSON type matches ``dtype``, else NULL."""
    kind = _kind(v, path)
    if isinstance(dtype, T.StringType):
        return F.when(kind == F.lit("STRING"), F.try_variant_get(v, path, "string"))
    if isinstance(dtype, T.LongType):
        return F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, path, "bigint"))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == F.lit("BOOLEAN"), F.try_variant_get(v, path, "boolean"))
    if isinstance(dtype, T.StructType):
        fields = [typed(_leaf(v, path), f"$.{f.name}", f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(kind.startswith("OBJECT"), F.struct(*fields))
    if isinstance(dtype, T.MapType):
        values = F.try_variant_get(v, path, "map<string,variant>")
        return F.when(kind.startswith("OBJECT"), F.transform_values(values, lambda _, x: typed(x, "$", dtype.valueType)))
    if isinstance(dtype, T.ArrayType):
        items = F.try_variant_get(v, path, "array<variant>")
        return F.when(kind.startswith("ARRAY"), F.transform(items, lambda x: typed(x, "$", dtype.elementType)))
    raise TypeError(f"unsupported leaf type {dtype}")


def _struct_from_variant(v: Column) -> Column:
    """The nested ping struct rebuilt from typed leaves."""
    meta = F.struct(
        *[typed(v, f"$.meta.{n}", T.StringType()).alias(n) for n in ("submissionDate", "geoCountry", "normalizedChannel", "os")]
    )
    environment = F.struct(
        F.struct(
            typed(v, "$.environment.settings.locale", T.StringType()).alias("locale"),
            typed(v, "$.environment.settings.telemetryEnabled", T.BooleanType()).alias("telemetryEnabled"),
        ).alias("settings"),
        F.struct(typed(v, "$.environment.addons.activeAddons", ADDON_MAP).alias("activeAddons")).alias("addons"),
    )
    inner = F.struct(*[typed(v, f"$.payload.payload.{n}", t).alias(n) for n, t in INNER_PAYLOAD_FIELDS])
    payload = F.struct(
        typed(v, "$.payload.test", T.StringType()).alias("test"),
        typed(v, "$.payload.events", EVENTS).alias("events"),
        inner.alias("payload"),
    )
    top = [typed(v, f"$.{n}", T.StringType()).alias(n) for n in ("documentId", "docType", "submissionDate", "appName", "clientId", "creationDate")]
    return F.struct(*top, meta.alias("meta"), environment.alias("environment"), payload.alias("payload"))


def rejection_reason(value: Column, v: Column) -> Column:
    """Why a line is rejected, NULL when it is accepted."""
    kind = F.schema_of_variant(v)
    missing = None
    for name in REQUIRED:
        s = typed(v, f"$.{name}", T.StringType())
        bad = s.isNull() | (s == F.lit(""))
        missing = bad if missing is None else (missing | bad)
    return (
        F.when(value.isNull(), F.lit("null_line"))
        .when(F.trim(value) == F.lit(""), F.lit("empty_line"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~kind.startswith("OBJECT"), F.lit("not_object"))
        .when(missing, F.lit("missing_dimension"))
    )


def parse_ping_lines(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every input line with its nested ping and rejection reason (NULL when accepted).

    Columns named in ``keep`` are carried along unchanged.
    """
    # Without this setting, which Spark reads when a plan runs, an object that repeats a key is no JSON.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = F.col(column)
    # The parser ignores what follows a complete value. Inside an array, before the line's own
    # checksum, the line must be exactly one value for the checksum to come second.
    checksum = F.sha2(value, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), checksum, F.lit('"]')))
    wrapped = lines.select(value.alias("line"), checksum.alias("checksum"), pair.alias("pair"), *keep)
    whole = F.try_variant_get("pair", "$[1]", "string") == F.col("checksum")
    parsed = wrapped.select("line", F.when(whole, _leaf(F.col("pair"), "$[0]")).alias("v"), *keep)
    return parsed.select(
        "line",
        rejection_reason(F.col("line"), F.col("v")).alias("reason"),
        _struct_from_variant(F.col("v")).alias("ping"),
        *keep,
    )


def accepted_pings(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines as nested ping rows in the store's schema (plus any ``keep`` columns)."""
    rows = parsed.where(F.col("reason").isNull())
    return rows.select(*[F.col(f"ping.{f.name}").cast(f.dataType).alias(f.name) for f in PING_SCHEMA.fields], *keep)


def rejected_lines(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected lines, unchanged, with their reason (plus any ``keep`` columns)."""
    return parsed.where(F.col("reason").isNotNull()).select(F.col("line").alias("value"), "reason", *keep)
