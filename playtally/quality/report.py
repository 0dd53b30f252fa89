"""Profile raw tables. Failed checks are reported without modifying data or failing the job."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from playtally.functions.missing import is_null_or_nan
from playtally.functions.names import quoted_col
from playtally.functions.parsing import NUMERIC_ID, is_valid_id, try_parse_timestamp_ntz
from playtally.operators.cleaning import normalize_names, nullify_missing_tokens
from playtally.operators.stacking import stack

_ID_CHECKS = {"user_id": "invalid_user_ids", "track_id": "invalid_track_ids"}


def quality_report(
    tables: Mapping[str, DataFrame],
    time_column: str = "listen_time",
    time_format: str | None = None,
    id_pattern: str = NUMERIC_ID,
) -> DataFrame:
    """Return one row per table, check and column, with a count ``n`` or a ``detail``.

    Every table is checked for ``missing_values``, ``duplicate_rows`` and ``data_types``. Tables
    with the relevant columns are also checked for ``invalid_user_ids``, ``invalid_track_ids`` and
    ``invalid_timestamps`` (in ``time_column``).
    """

    def get_field_checks(field: StructField) -> Iterator[tuple[str, Column]]:
        value = quoted_col(field.name)
        yield "missing_values", is_null_or_nan(field)
        if field.name in _ID_CHECKS:
            yield _ID_CHECKS[field.name], ~is_valid_id(value, id_pattern)
        if field.name == time_column:
            is_string = isinstance(field.dataType, StringType)
            parsed_time = (
                try_parse_timestamp_ntz(value, time_format) if is_string else value
            )
            yield "invalid_timestamps", parsed_time.isNull()

    return stack(
        {name: _profile(df, get_field_checks) for name, df in tables.items()},
        "table_name",
    )


def _profile(
    df: DataFrame,
    get_field_checks: Callable[[StructField], Iterator[tuple[str, Column]]],
) -> DataFrame:
    """Run all checks in a single scan.

    Row-level checks run before the shuffle. To count duplicates, only a 128-bit hash of each row
    is shuffled, along with a one-character code for each check it failed.
    """
    df = nullify_missing_tokens(normalize_names(df))
    checks = [
        (check, field.name, cond)
        for field in df.schema
        for check, cond in get_field_checks(field)
    ]
    check_codes = [chr(ord("A") + index) for index in range(len(checks))]
    failed_codes = concat_ws(
        "", *(when(cond, code) for (*_, cond), code in zip(checks, check_codes))
    )
    row_hashes = (
        xxhash64(lit(seed), *map(quoted_col, df.columns)) for seed in range(2)
    )
    distinct_rows = df.groupBy(*row_hashes, failed_codes.alias("failed")).count()

    def sum_or_zero(counts: Column) -> Column:
        return coalesce(F.sum(counts), lit(0))

    results = [
        _check_result_struct("duplicate_rows", None, n=sum_or_zero(col("count") - 1))
    ]
    for field in df.schema:
        results.append(
            _check_result_struct(
                "data_types", field.name, detail=field.dataType.simpleString()
            )
        )
    for (check, column, _), code in zip(checks, check_codes):
        failed_count = when(col("failed").contains(code), col("count"))
        results.append(_check_result_struct(check, column, n=sum_or_zero(failed_count)))
    return distinct_rows.agg(array(*results).alias("findings")).select(
        inline("findings")
    )


def _check_result_struct(
    check: str, column: str | None, n: Column | None = None, detail: str | None = None
) -> Column:
    return struct(
        lit(check).alias("check_name"),
        lit(column).cast("string").alias("column_name"),
        lit(n).cast("bigint").alias("n"),
        lit(detail).cast("string").alias("detail"),
    )
