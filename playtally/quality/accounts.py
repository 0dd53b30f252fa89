"""Integrity checks between plays and user accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from playtally.operators.joins import lookup_join
from playtally.operators.stacking import union_by_name


def listener_integrity_audit(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Return users flagged as ``unknown_user``, ``never_played`` or ``played_before_signup``."""
    accounts = users.select("user_id", "created_at")
    plays_with_signup = lookup_join(
        plays.select("seq", "user_id", "listen_time"), accounts, "user_id", "left"
    )
    n_plays = count("listen_time")
    n_pre_signup_plays = count_if(col("listen_time") < col("created_at"))
    finding = (
        when(count("is_account") == 0, "unknown_user")
        .when(n_plays == 0, "never_played")
        .when(n_pre_signup_plays > 0, "played_before_signup")
    )
    return (
        union_by_name([plays_with_signup, accounts.withColumn("is_account", lit(True))])
        .groupBy("user_id")
        .agg(
            finding.alias("finding"),
            n_plays.alias("plays"),
            n_pre_signup_plays.alias("early_plays"),
            F.min("listen_time").alias("first_play"),
            F.max("created_at").alias("created_at"),
        )
        .filter(col("finding").isNotNull())
    )
