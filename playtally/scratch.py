"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from playtally.filesystem import make_temporary_folder
from playtally.sinks.files import write_parquet


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="playtally-")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root. Data written there is not cleaned up."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def temporary_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under the scratch root that is deleted when the application exits."""
    return make_temporary_folder(spark, _scratch_root(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to temporary Parquet files so that plans can reuse them without recomputing.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics, so a downstream join broadcasts the result only if it really is small.
    """
    return write_parquet(rows, temporary_dir(rows.sparkSession, label))
