"""Keyed, windowed and ranked operations written for large, skewed data.

Every operation here is a declarative plan: aggregations run partially
before their shuffle, joins are left to the planner (which broadcasts only
sides whose estimated size is under the broadcast threshold and falls back
to sort-merge otherwise), and no result passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row of each key by ``order`` (smallest first).

    Each map task trims its rows to one per key before the shuffle, so a hot
    key never gathers all its rows in one task. The rows are shuffled as they
    are; an aggregation would pack them in structs that hold ``keys`` and
    ``order`` twice. Null keys form their own group.
    """
    return top_n_per_group(df, keys, _cols(order), 1, "_place").drop("_place")


def count_and_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    count_name: str = "copies") -> DataFrame:
    """First row per key by ``order`` plus the number of rows of the key."""
    value_cols = [c for c in df.columns]
    agg = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*_cols(order))).alias("_first"),
        F.count(F.lit(1)).alias(count_name),
    )
    return agg.select("_first.*", count_name)


def new_rows(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``existing`` (a left anti join)."""
    return df.join(existing.select(*keys), on=list(keys), how="left_anti")


def join_prefixed(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  prefix: str, how: str = "inner") -> DataFrame:
    """Equi-join keeping both sides' columns; the right side's names get a
    prefix so the result has no duplicate names and can be written."""
    renamed = right.select(*[F.col(c).alias(prefix + c) for c in right.columns])
    return left.join(renamed, left[left_key] == renamed[prefix + right_key], how)


def windowed_count(df: DataFrame, keys: Sequence[str], ts: str, size: str = "1 hour",
                   count_name: str = "n") -> DataFrame:
    """Rows per key and tumbling event-time window, windows as [start, end)."""
    agg = df.where(F.col(ts).isNotNull()).groupBy(*keys, F.window(ts, size).alias("w")).agg(
        F.count(F.lit(1)).alias(count_name))
    return agg.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), count_name)


def sorted_values_per_key(df: DataFrame, key: str, value: str,
                          values_name: str = "values", count_name: str = "n_rows") -> DataFrame:
    """All non-null values of each key in one array sorted by code point,
    with the key's total row count (null values included).

    The values are first reduced to (key, value, multiplicity) with a
    shuffle on both columns, which spreads a hot key over many tasks;
    only distinct values then reach the per-key collection.
    """
    per_value = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_m"))
    per_key = per_value.groupBy(key).agg(
        F.sort_array(F.collect_list(
            F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_m").alias("m")))
        )).alias("_vm"),
        F.sum("_m").alias(count_name),
    )
    values = F.flatten(F.transform(F.col("_vm"), lambda x: F.array_repeat(x["v"], x["m"].cast("int"))))
    return per_key.select(key, values.alias(values_name), F.col(count_name).cast("long").alias(count_name))


def sort_spread(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Global sort by ``order`` where the order among equal keys is free.

    A range-partitioned sort sends all rows of one key value to one task;
    a hot key would then be sorted by a single task. A deterministic
    tiebreaker (the row's position in its input partition) lets the range
    boundaries fall inside a hot key, so its rows spread over many tasks.
    """
    return (df.withColumn("_tiebreak", F.monotonically_increasing_id())
            .orderBy(*_cols(order), F.col("_tiebreak")).drop("_tiebreak"))


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by a unique order: a per-partition top-n then a
    merge, never a full sort."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int, rank_name: str = "rank") -> DataFrame:
    """Ranks 1..n per group by ``order`` (ties broken by the order itself).

    Spark trims each partition to n rows per group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def sequence_rank(df: DataFrame, order: Sequence[Column], rank_name: str = "rank",
                  rank_type: str = "int") -> DataFrame:
    """Number all rows 1..N in a total order, without one global partition.
    ``rank_type`` is ``long`` for tables that can have over 2 billion rows.

    The rows are range-partitioned by the order and sorted once. An
    increasing id then holds each row's partition and its place there, and a
    small table of per-partition counts (one row per partition) supplies the
    offsets. The ids are written once (a reliable checkpoint in the shared
    checkpoint folder), so that both uses see the same ones.
    """
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id())
              .select(*df.columns, F.shiftright("_id", 33).alias("_pid"),
                      F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
              .checkpoint(eager=True))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_offset") + F.col("_place") + 1).cast(rank_type).alias(rank_name))


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per key; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
