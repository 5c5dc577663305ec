"""Projection, filtering and unnesting of nested records.

These operators only build expressions; Catalyst pushes the filters and the column and
nested-field pruning down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A projection spec: (source column or path or expression, target type or None, output name).
Spec = tuple[str | Column, str | None, str]


def _expr(source: str | Column) -> Column:
    return F.col(source) if isinstance(source, str) else source


def typed_projection(df: DataFrame, specs: Sequence[Spec]) -> DataFrame:
    """Select, cast leniently and rename. A NULL struct on a nested path gives NULL."""
    cols = []
    for source, type_name, name in specs:
        col = _expr(source)
        if type_name is not None:
            col = col.try_cast(type_name)
        cols.append(col.alias(name))
    return df.select(*cols)


def struct_flatten(df: DataFrame, paths: dict[str, str], keep: Iterable[str] = ()) -> DataFrame:
    """Lift nested fields (`a.b.c`) to top-level columns named by `paths`."""
    return df.select(*[F.col(c) for c in keep], *[F.col(p).alias(n) for p, n in paths.items()])


def require_not_null(df: DataFrame, *paths: str | Column) -> DataFrame:
    """Keep rows where every listed column or nested field is present."""
    cond = F.lit(True)
    for p in paths:
        cond = cond & _expr(p).isNotNull()
    return df.where(cond)


def valid_interval(df: DataFrame, start: str | Column, end: str | Column) -> DataFrame:
    """Keep rows whose end is strictly after their start, compared as whole numbers."""
    return df.where(_expr(end).try_cast("bigint") > _expr(start).try_cast("bigint"))


def flag_filter(df: DataFrame, flag: str | Column) -> DataFrame:
    """Keep rows whose flag is true; false and NULL drop."""
    return df.where(F.coalesce(_expr(flag), F.lit(False)))


def threshold_filter(df: DataFrame, col: str | Column, bound) -> DataFrame:
    """Keep rows strictly above a constant; NULL drops."""
    return df.where(_expr(col) > F.lit(bound))


def array_member_filter(df: DataFrame, array: str | Column, value) -> DataFrame:
    """Keep rows whose array holds the value (case-sensitive); NULL arrays drop."""
    return df.where(F.coalesce(F.array_contains(_expr(array), F.lit(value)), F.lit(False)))


def non_empty_filter(df: DataFrame, array: str | Column) -> DataFrame:
    """Drop rows whose array is NULL or empty."""
    return df.where(F.size(_expr(array)) > 0)


def explode_rows(df: DataFrame, array: str | Column, name: str,
                 position: str | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per element with all parent columns; NULL or empty arrays drop the parent
    unless `keep_empty`, which keeps it once with a NULL element (and position)."""
    arr = _expr(array)
    if position:
        gen = F.posexplode_outer(arr) if keep_empty else F.posexplode(arr)
        return df.select("*", gen.alias(position, name)).withColumn(position, F.col(position) + 1)
    gen = F.explode_outer(arr) if keep_empty else F.explode(arr)
    return df.select("*", gen.alias(name))


def child_table(df: DataFrame, parent_cols: dict[str, str | Column], array: str | Column,
                element_specs: Sequence[Spec], element: str = "_el") -> DataFrame:
    """Flat table of an array of structs, carrying chosen parent columns.

    `parent_cols` maps output names to parent expressions; `element_specs` project fields of
    the element, referenced as `<element>.<field>`.
    """
    parents = [_expr(src).alias(name) for name, src in parent_cols.items()]
    exploded = df.select(*parents, F.explode(_expr(array)).alias(element))
    specs = [(name, None, name) for name in parent_cols] + list(element_specs)
    return typed_projection(exploded, specs)
