"""Exact percentiles of groups that may be too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit


def weighted_percentiles(
    histogram: DataFrame,
    by: str,
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int],
    bucket_widths: Sequence[float],
) -> DataFrame:
    """Return the smallest value per group whose cumulative weight reaches each percentile.

    The output columns are ``by``, ``pct``, ``weight_col`` (the group's total weight) and
    ``value_col``. The first pass aggregates coarse buckets and finds the one containing each
    percentile. Each later pass refines only that bucket, down to individual values in the last
    pass. Window partitions are therefore bounded by the number of sub-buckets per bucket.

    ``bucket_widths`` must be descending powers of two. ``histogram`` has one row per group and
    value, and should be cheap to read, since every pass scans it.
    """
    bucket_exprs = [floor(col(value_col) / width) for width in bucket_widths] + [
        col(value_col)
    ]
    target_buckets = _cell_of_percentile(
        histogram.groupBy(by, bucket_exprs[0].alias("cell"))
        .agg(F.sum(weight_col).alias("held"))
        .withColumn("total", F.sum("held").over(Window.partitionBy(by)))
        .withColumn("pct", explode(lit(list(percentiles))))
        .withColumn("needed", expr("greatest((total * pct + 99) div 100, 1)")),
        by,
    )
    for coarse_bucket, fine_bucket in pairwise(bucket_exprs):
        target_buckets = _cell_of_percentile(
            histogram.select(
                by, weight_col, coarse_bucket.alias("cell"), fine_bucket.alias("part")
            )
            .join(target_buckets, [by, "cell"])
            .groupBy(by, "pct", "total", "needed", col("part").alias("cell"))
            .agg(F.sum(weight_col).alias("held")),
            by,
        )
    return target_buckets.select(
        by, "pct", col("total").alias(weight_col), col("cell").alias(value_col)
    )


def _cell_of_percentile(buckets: DataFrame, by: str) -> DataFrame:
    """Return the bucket where cumulative weight reaches ``needed``, and the offset within it."""
    preceding_weight = F.sum("held").over(
        Window.partitionBy(by, "pct").orderBy("cell")
    ) - col("held")
    bucket_offsets = buckets.withColumn("needed", col("needed") - preceding_weight)
    return bucket_offsets.filter("needed BETWEEN 1 AND held").drop("held")
