"""Uniform, deterministic hash bucketing for storage partitions and model folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Hash ``key`` to a deterministic bucket id from 0 to ``num_buckets`` - 1."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
