"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, without a join."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that expands each input row into one row per record of columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def count_table_rows(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return the name and row count of each table, including empty tables."""
    return union_all(
        df.agg(F.lit(name).alias(name_col), F.count("*").alias(count_col))
        for name, df in tables.items()
    )


def explode_range(
    df: DataFrame, limit_sql: str, output_col: str, step: int = 4096
) -> DataFrame:
    """Repeat each row with ``output_col`` from 1 to a positive ``limit_sql``, splitting long ranges across tasks."""
    chunk_starts = df.withColumn(
        output_col, F.expr(f"explode(sequence(1, {limit_sql}, {step}))")
    ).hint("rebalance")
    return chunk_starts.withColumn(
        output_col,
        F.expr(
            f"explode(sequence({output_col}, least({output_col} + {step - 1}, {limit_sql})))"
        ),
    )


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys inserted, deleted or updated between two table snapshots, using null-safe equality."""
    changed_rows = (
        old_df.unionByName(new_df)
        .groupBy(*new_df.columns)
        .agg(F.count("*").alias("_sides"))
        .filter("_sides = 1")
    )
    return changed_rows.select(*key_cols).distinct()
