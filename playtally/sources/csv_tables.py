"""Read CSV tables whose files all have a header row and the same columns.

For directories with mixed schemas, see :mod:`playtally.sources.landing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from playtally.functions.names import quoted_col
from playtally.functions.parsing import TEXT_TYPES, narrowest_type
from playtally.operators.cleaning import nullify_missing_tokens

# RFC 4180: a header row, with quotes inside quoted fields escaped by doubling.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# Spark reads a quoted empty field as null unless nullValue is set to another string.
_UNUSED_NULL_MARKER = "\0null\0"


def read_csv_lossless(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by ``write_csv``, preserving all values, including empty strings."""
    return spark.read.options(
        **CSV_DIALECT,
        multiLine=True,
        lineSep="\n",
        nullValue=_UNUSED_NULL_MARKER,
        mode="FAILFAST",
    ).csv(path, schema=schema)


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read CSV with a header as strings, converting empty fields and tokens like ``N/A`` to null.

    With ``infer_types``, a column is cast to bigint or double if all its values fit that type. This
    takes an extra pass and drops leading zeros, so an ID such as ``007`` becomes 7.
    """
    df = nullify_missing_tokens(
        spark.read.options(**CSV_DIALECT, multiLine=True, enforceSchema=False).csv(path)
    )
    return with_inferred_types(df) if infer_types else df


def compare_types(source: DataFrame, staged: DataFrame) -> DataFrame:
    """Report each column's type in ``source`` and ``staged``, and its staged non-null count."""
    results = (
        struct(
            lit(name).alias("column_name"),
            lit(source_type).alias("source_type"),
            lit(staged_type).alias("inferred_type"),
            count(quoted_col(name)).alias("n_values"),
        )
        for (_, source_type), (name, staged_type) in zip(
            source.dtypes, staged.dtypes, strict=True
        )
    )
    return staged.agg(array(*results).alias("findings")).select(inline("findings"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to bigint or double if all its values fit that type."""
    type_indices = df.select(
        [F.max(narrowest_type(quoted_col(name))) for name in df.columns]
    ).first()
    dtypes = {
        name: TEXT_TYPES[index or 0] for name, index in zip(df.columns, type_indices)
    }
    numeric = {
        name: dtype for name, dtype in dtypes.items() if dtype in ("bigint", "double")
    }
    return df.withColumns(
        {name: quoted_col(name).cast(dtype) for name, dtype in numeric.items()}
    )
