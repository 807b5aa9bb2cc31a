"""Which fields, of which types, landed ping lines really carry."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingsmith.functions import columns as C
from pingsmith.sources.json_lines import parse_ping_lines
from pingsmith.sources.pings import PING_SCHEMA

ANY = "*"
# Objects whose keys are data, not field names.
KEYED_BY_DATA = frozenset({"environment/addons/activeAddons"})
NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
DECLARED = {
    T.StructType: "object", T.MapType: "object", T.ArrayType: "array",
    T.StringType: "string", T.BooleanType: "boolean", T.LongType: "integer",
}


def _integer(text: str) -> int | float:
    """The number if it has 64 bits; any other one only needs to be no integer."""
    value = int(text) if len(text) <= 20 else 0.5
    return value if -(2**63) <= value < 2**63 else 0.5


def value_paths(document: str) -> set[tuple[str, str]]:
    """The (path, type) pairs of all values inside one JSON object; of a repeated key the last value counts."""
    found = set()
    todo = [("", json.loads(document, parse_int=_integer, parse_float=lambda text: 0.5))]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            children = ((ANY if path in KEYED_BY_DATA else key, child) for key, child in value.items())
        elif isinstance(value, list):
            children = ((ANY, child) for child in value)
        else:
            continue
        for key, child in children:
            below = f"{path}/{key}" if path else key
            found.add((below, NAMES[type(child)]))
            if isinstance(child, (dict, list)):
                todo.append((below, child))
    return found


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(pair for line in batch.column(0) for pair in value_paths(line.as_py()))
        # Half of a surrogate pair is no text that Spark can hold.
        paths = [path.encode("utf-8", "replace").decode() for path, _ in counts]
        yield pa.RecordBatch.from_pydict(
            {"path": pa.array(paths, pa.string()), "type": pa.array([t for _, t in counts], pa.string()),
             "lines": pa.array(list(counts.values()), pa.int64())}
        )


def declared_paths(dtype: T.DataType = PING_SCHEMA, path: str = "") -> list[tuple[str, str]]:
    """The (path, type) pairs that the declared ping schema has a place for."""
    if isinstance(dtype, T.StructType):
        children = [(f.name, f.dataType) for f in dtype.fields]
    elif isinstance(dtype, T.MapType):
        children = [(ANY, dtype.valueType)]
    elif isinstance(dtype, T.ArrayType):
        children = [(ANY, dtype.elementType)]
    else:
        return []
    pairs = []
    for key, child in children:
        below = f"{path}/{key}" if path else key
        pairs += [(below, DECLARED[type(child)]), (below, "null"), *declared_paths(child, below)]
    return pairs


def ping_schema_drift(lines: DataFrame) -> DataFrame:
    """Per path and type: accepted lines with such a value, their share, and whether the declared schema keeps it.

    Lines are told apart by the ingestion's own test. Each batch of lines is counted where it
    is read, so only (path, type) counts are shuffled.
    """
    accepted = parse_ping_lines(lines).where("reason IS NULL").select("line")
    total = accepted.agg(F.count(F.lit(1))).scalar()
    counts = accepted.mapInArrow(_count_paths, "path string, type string, lines bigint").groupBy("path", "type").agg(F.sum("lines").alias("lines"))
    declared = lines.sparkSession.createDataFrame(declared_paths(), "path string, type string").withColumn("declared", F.lit(True))
    return counts.join(F.broadcast(declared), ["path", "type"], "left").select(
        "path", "type", "lines", C.ratio(F.col("lines"), total).alias("share"), F.coalesce("declared", F.lit(False)).alias("expected")
    )
