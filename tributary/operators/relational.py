"""Relational building blocks shared by the jobs.

All of them are declarative DataFrame plans: aggregations get Spark's partial
(map-side) aggregation, so a hot key costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with the number of its copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(col).asc())
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names (in order) as one row."""
    names = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        names.alias("column_names"),
    )


def with_total_count(df: DataFrame, name: str = "ttl_records") -> DataFrame:
    """Adds the table's row count to every row.

    The count is a scalar subquery, computed once and inlined as a value, so the rows
    are never gathered into one partition (as ``count(*) over ()`` would do).
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.withColumn(name, total)


def with_group_size(df: DataFrame, key: str, name: str = "ttl") -> DataFrame:
    """Adds each row's group size; a null key gets a null size.

    The sizes are aggregated first and joined back on the key; adaptive execution
    broadcasts the small aggregated side once its real size is known.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, on=key, how="left")


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    count_col: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values, plus the key's row count.

    ``max_by`` aggregates partially on each map task, so a key holding a third of the
    table still moves one row per task through the shuffle.
    """
    value_cols = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in value_cols])
    rank = F.struct(*order)
    aggs = [F.max_by(row, rank).alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_row")[c].alias(c) for c in value_cols]]
    if count_col:
        cols.append(count_col)
    return out.select(*cols)


def head_tail(df: DataFrame, order: list[str], n: int = 5, label: str = "position") -> DataFrame:
    """First and last ``n`` rows in the order of ``order`` (ascending, nulls first).

    Rows are labelled 'head' and 'tail'. Each side is a top-k (per-partition top ``n``,
    then one merge), never a full sort of the table.
    """
    head_order = [F.col(c).asc_nulls_first() for c in order]
    tail_order = [F.col(c).desc_nulls_last() for c in order]
    cols = [label, *df.columns]
    head = df.orderBy(*head_order).limit(n).withColumn(label, F.lit("head")).select(*cols)
    tail = df.orderBy(*tail_order).limit(n).withColumn(label, F.lit("tail")).select(*cols)
    return head.unionByName(tail)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches with the same columns, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def project_derive(df: DataFrame, columns: list[str | Column] | None = None, **derived: Column) -> DataFrame:
    """Select (and reorder or rename, via aliased columns) and add computed columns."""
    out = df.select(*columns) if columns else df
    return out.withColumns(derived) if derived else out


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is present; for floating-point columns NaN counts as missing."""
    c = F.col(col)
    dtype = dict(df.dtypes)[col]
    keep = c.isNotNull()
    if dtype in ("double", "float"):
        keep = keep & ~F.isnan(c)
    return df.where(keep)


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (either bound optional); pushed into Parquet scans."""
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return df.where(cond)


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of the given columns (a GROUP BY without aggregates)."""
    return df.select(*columns).distinct()
