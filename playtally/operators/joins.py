"""Skew-aware joins between a large fact table and a dimension table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playtally.operators.skew import (
    KeySkewStats,
    repartition_by_row_count,
    with_salt_count,
)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skew_of: DataFrame | KeySkewStats | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to a ``dimension`` that has few rows per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A dimension within the broadcast
    threshold is broadcast. Otherwise fact rows with hot keys are salted, and the matching dimension
    rows are replicated for each salt. The salt is a hash of the whole fact row, so it is stable
    across task retries; keep a column such as ``seq`` to distinguish otherwise identical rows.

    Detecting hot keys requires a scan of ``facts``. To avoid it, set ``skew_of`` to a cheaper
    DataFrame with the same hot keys, or to an existing ``KeySkewStats``.

    If ``rows`` gives the fact row count, a shuffle join scales its partition count to match.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched dimension rows: {how}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), join_keys, how)

    def shuffle_join(
        left: DataFrame, right: DataFrame, columns: list[str]
    ) -> DataFrame:
        if rows is not None:
            # A dimension already partitioned by the join keys would impose its partition count.
            left, right = (
                repartition_by_row_count(side, rows, *columns) for side in (left, right)
            )
        return left.join(right, columns, how)

    skew_source = facts if skew_of is None else skew_of
    hot_keys = (
        skew_source
        if isinstance(skew_source, KeySkewStats)
        else KeySkewStats(skew_source)
    ).hot(join_keys)
    if not hot_keys:
        return shuffle_join(facts, dimension, join_keys)
    salted_facts = with_salt_count(facts, join_keys, hot_keys).withColumn(
        "_salt", pmod(_row_hash(facts), "_pieces")
    )
    replicated_dimension = with_salt_count(dimension, join_keys, hot_keys).withColumn(
        "_salt", explode(sequence(lit(0), col("_pieces") - 1))
    )
    sides = (side.drop("_pieces") for side in (salted_facts, replicated_dimension))
    return shuffle_join(*sides, [*join_keys, "_salt"]).drop("_salt")


def _row_hash(df: DataFrame) -> Column:
    # Spark cannot hash map types, so cast the row to a string if the schema contains one.
    has_map = "map<" in df.schema.simpleString()
    return xxhash64(struct("*").cast("string") if has_map else "*")
