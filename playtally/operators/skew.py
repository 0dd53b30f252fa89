"""Handle data skew: size shuffles by row count and detect hot keys that would overload a task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    expr,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

Transform = Callable[[DataFrame], DataFrame]

# A few sorts and aggregations over this many narrow rows use about 200 MB.
ROWS_PER_TASK = 400_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_rows(rows: int) -> int:
    """Return the number of partitions needed for ``rows`` rows at ``ROWS_PER_TASK`` each."""
    return math.ceil(rows / ROWS_PER_TASK)


def repartition_by_row_count(table: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the row estimate ``rows``.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, but plays use about 30x
    that in sorts and aggregations. Defer to AQE only when one partition per core is small enough.
    """
    spark = table.sparkSession
    num_partitions = partitions_for_rows(rows)
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        return table.repartition(*keys)
    return table.repartition(num_partitions, *keys)


class KeySkewStats:
    """Lazily computed, cached hot-key statistics for a table.

    The first pass also counts the columns in ``expected``, so one scan serves the whole query.
    For a pre-aggregated table, ``weight`` names the column holding the source row counts.
    """

    def __init__(
        self, table: DataFrame, expected: Sequence[str] = (), weight: str | None = None
    ):
        self._table = table
        self._expected = [(column,) for column in expected]
        self._weight = col(weight) if weight else lit(1)
        self._found: dict[tuple[str, ...], dict[int, int]] = {}
        self._rows: int | None = None

    def rows(self) -> int:
        """Return the total row count, reusing the hot-key scan where possible."""
        if self._rows is None and self._expected:
            self._count(self._expected)
        if self._rows is None:
            self._rows = self._table.agg(F.sum(self._weight)).first()[0] or 0
        return self._rows

    def hot(self, keys: Sequence[str]) -> dict[int, int]:
        """Return a mapping from each hot key's ``xxhash64`` to its number of salt buckets.

        The bucket size is a quarter of the average shuffle partition's row count, capped at
        ``ROWS_PER_TASK``. A key is hot if it exceeds that size, so there are fewer than four hot
        keys per task, regardless of table size.
        """
        if tuple(keys) not in self._found:
            self._count(sorted({tuple(keys), *self._expected} - self._found.keys()))
        return self._found[tuple(keys)]

    def _count(self, key_sets: list[tuple[str, ...]]) -> None:
        hashes = posexplode(array(*(xxhash64(*keys) for keys in key_sets)))
        counts_df = (
            self._table.select(
                hashes.alias("which", "key_hash"), self._weight.alias("weight")
            )
            .groupBy("which", "key_hash")
            .agg(F.sum("weight").alias("rows"))
        )
        spark = self._table.sparkSession
        total_rows = counts_df.select(F.sum("rows") / len(key_sets)).scalar()
        bucket_size = least(
            total_rows / (4 * shuffle_partitions(spark)), lit(ROWS_PER_TASK)
        )
        salt_counts_df = counts_df.select(
            "which", "key_hash", ceil(col("rows") / bucket_size).alias("pieces")
        )
        hot_keys_df = salt_counts_df.filter("pieces > 1").agg(
            collect_list(struct("*")).alias("hot")
        )
        ((hot_keys, row_count),) = hot_keys_df.select("hot", total_rows).collect()
        self._rows = round(row_count or 0)
        for index, keys in enumerate(key_sets):
            self._found[keys] = {
                key: salt_count
                for set_index, key, salt_count in hot_keys
                if set_index == index
            }


def with_salt_count(
    table: DataFrame, keys: Sequence[str], hot: dict[int, int]
) -> DataFrame:
    """Add ``_pieces``: the key's salt bucket count from :meth:`KeySkewStats.hot`, or 1 if not hot."""
    if not hot:
        return table.withColumn("_pieces", lit(1))
    # Spark map lookups are linear scans, so look up only hot keys and put the hottest first.
    entries = (f"{key}L, {hot[key]}L" for key in sorted(hot, key=hot.get, reverse=True))
    salt_counts = expr(f"map({', '.join(entries)})")
    key_hash = xxhash64(*keys)
    return table.withColumn(
        "_pieces", when(key_hash.isin(*hot), salt_counts[key_hash]).otherwise(1)
    )


def transform_with_skew_handling(
    table: DataFrame,
    key: str,
    ordinary: Transform,
    hot: Transform,
    sizes: KeySkewStats | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Apply one of two equivalent per-key transforms, depending on whether the key is hot.

    ``ordinary`` receives the non-skewed rows, partitioned by key so its windows and aggregations
    share a single shuffle. That shuffle is sized for ``rows`` rows, defaulting to the count from
    ``sizes``. ``hot`` receives the hot-key rows and must distribute them across tasks itself.
    """
    sizes = sizes or KeySkewStats(table)
    hot_keys = sizes.hot([key])
    rows = sizes.rows() if rows is None else rows
    if not hot_keys:
        return ordinary(repartition_by_row_count(table, rows, key))
    tagged_df = with_salt_count(table, [key], hot_keys)
    ordinary_df, hot_df = (
        tagged_df.filter(predicate).drop("_pieces")
        for predicate in ("_pieces = 1", "_pieces > 1")
    )
    return ordinary(repartition_by_row_count(ordinary_df, rows, key)).unionByName(
        hot(hot_df)
    )
