"""Declarative table specs: which source paths become which typed output columns.

A spec compiles to one ``where`` plus one ``select`` of built-in expressions, so
Catalyst can push the filter and prune nested columns down to the scan. A path is
a tuple of names (or a slash-separated string); slashes are used instead of dots
because add-on IDs, which can be map keys, contain dots.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Transform = Callable[[Column], Column]


def split_path(path: str | Sequence[str]) -> tuple[str, ...]:
    if isinstance(path, str):
        return tuple(p for p in path.split("/") if p)
    return tuple(path)


@dataclass(frozen=True)
class Field:
    """One output column: name, source path, output type and an optional transform.

    The transform receives the source value (NULL when the path is absent) and
    returns a Column; ``None`` means the value is copied. Several fields may read
    the same path.
    """

    name: str
    path: str | Sequence[str]
    dtype: T.DataType = T.StringType()
    transform: Transform | None = None


@dataclass(frozen=True)
class TableSpec:
    """Ordered fields plus a predicate on source paths and one on output columns."""

    fields: Sequence[Field]
    where: Callable[[Callable[[str], Column]], Column] | None = None
    post_filter: Callable[[DataFrame], Column] | None = None
    keep: Sequence[str] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype, True) for f in self.fields])


def resolve(schema: T.StructType, path: str | Sequence[str]) -> tuple[Column, T.DataType | None]:
    """Build the Column reading a path from a row of ``schema``.

    Struct segments use ``getField``; map segments use ``try_element_at`` (so keys
    with dots work). An absent segment makes the whole path a NULL, typed with the
    declared output type by the caller. Returns the column and the source type, or
    ``(None-literal, None)`` when the path does not exist.
    """
    parts = split_path(path)
    if not parts:
        raise ValueError("empty path")
    dtype: T.DataType = schema
    col: Column | None = None
    for name in parts:
        if isinstance(dtype, T.StructType):
            if name not in dtype.fieldNames():
                return F.lit(None), None
            col = F.col(name) if col is None else col.getField(name)
            dtype = dtype[name].dataType
        elif isinstance(dtype, T.MapType) and col is not None:
            col = F.try_element_at(col, F.lit(name))
            dtype = dtype.valueType
        else:
            return F.lit(None), None
    return col, dtype


def source_column(df: DataFrame, path: str | Sequence[str]) -> Column:
    """The value at a path, NULL when the schema lacks it."""
    return resolve(df.schema, path)[0]


def _coerce(c: Column, src: T.DataType | None, dtype: T.DataType) -> Column:
    if src is not None and src == dtype:
        return c
    if isinstance(dtype, (T.StructType, T.MapType, T.ArrayType)) and src is None:
        return F.lit(None).cast(dtype)
    return c.try_cast(dtype) if _castable(dtype) else c.cast(dtype)


def _castable(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.NumericType, T.BooleanType, T.StringType, T.DateType, T.TimestampType))


def field_column(df: DataFrame, f: Field) -> Column:
    src, src_type = resolve(df.schema, f.path)
    if f.transform is None:
        out = _coerce(src, src_type, f.dtype)
    else:
        if src_type is None:
            src = F.lit(None)
        out = f.transform(src)
        # A transform's result is coerced like a copied value: try_cast, so text that
        # does not fit the declared type becomes NULL instead of failing the job.
        out = out.try_cast(f.dtype) if _castable(f.dtype) else out.cast(f.dtype)
    return out.alias(f.name)


def project(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a spec: filter on source paths, one typed projection, then the output filter.

    Columns named in ``spec.keep`` (for example a partition day) are carried through
    after the declared fields.
    """
    if spec.where is not None:
        df = df.where(spec.where(lambda p: source_column(df, p)))
    cols = [field_column(df, f) for f in spec.fields] + [F.col(k) for k in spec.keep]
    out = df.select(*cols)
    if spec.post_filter is not None:
        out = out.where(spec.post_filter(out))
    return out
