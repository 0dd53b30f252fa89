"""Rank rows within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from playtally.scratch import materialize


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order``, numbered from 1 in column ``rank``.

    Spark applies the limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``k`` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= k)


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], rank: str
) -> DataFrame:
    """Add a 1-based global row number by ``order``, avoiding a single-partition sort.

    Rows are range-partitioned evenly, numbered within each partition, and offset by the row count
    of the preceding partitions. Range boundaries are sampled, so the partitioned rows are
    materialized to give both downstream plans the same boundaries.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
    )
    offset = lit(list(offsets)).cast("array<bigint>")[col("_range")]
    local_row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return partitioned_df.withColumn(rank, offset + local_row_number).drop("_range")
