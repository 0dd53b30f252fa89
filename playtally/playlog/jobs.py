"""Play log jobs that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.playlog import upkeep
from playtally.scratch import scratch_dir
from playtally.sources.tables import read_plays, read_table


def compact_play_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the play log as a deduplicated, date-partitioned table."""
    output = output or scratch_dir(spark, "compact_log")
    return upkeep.compact_play_log(read_plays(spark, data_dir), output)


def merge_new_plays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge raw partner plays into the play log, inserting only new plays."""
    output = output or scratch_dir(spark, "merged_log")
    play_log = upkeep.MergedPlayLog(spark, f"{output}/plays")
    play_log.add(read_plays(spark, data_dir), "log")
    play_log.add_raw(
        read_table(spark, data_dir, "raw_streams"), "partner", f"{output}/screened"
    )
    return play_log.read()
