"""Small table-level building blocks shared by the staging, mart and report code."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def map_columns(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Rename physical columns to canonical names; names absent from ``df`` are skipped."""
    if not mapping:
        return df
    present = {src: dst for src, dst in mapping.items() if src in df.columns and src != dst}
    return df.withColumnsRenamed(present) if present else df


def require_columns(df: DataFrame, cols: Iterable[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming the missing columns; runs no Spark job."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns {missing}; found {df.columns}")


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    return df.dropna(subset=list(cols))


def with_default(df: DataFrame, col: str, value) -> DataFrame:
    """Add a constant column only when the column is absent."""
    return df if col in df.columns else df.withColumn(col, F.lit(value))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL values per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def select_where(df: DataFrame, col: str, value, cols: Sequence[str] | None = None) -> DataFrame:
    """Equality filter, then projection."""
    out = df.where(F.col(col) == F.lit(value))
    return out.select(*cols) if cols else out


def with_flags(df: DataFrame, col: str, values: Mapping[str, str]) -> DataFrame:
    """0/1 indicator columns ``name -> value``; a NULL input gives 0."""
    return df.withColumns({name: F.col(col).eqNullSafe(F.lit(v)).cast("int")
                           for name, v in values.items()})


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under an explicit order.

    ``row_number() == 1`` lets Spark insert a per-partition group limit before the
    shuffle, so a key with many rows sends only one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency table; NULL is a group of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "rows") -> DataFrame:
    """Row count per named table, one aggregate per table unioned together."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col))
               .select(F.lit(name).alias(name_col), F.col(count_col))
             for name, df in tables.items()]
    return union_all(parts)


def sort_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending multi-key sort with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows under an explicit order (a distributed top-k, not a full sort)."""
    return sort_by(df, order).limit(n)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
