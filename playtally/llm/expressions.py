"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)

from playtally.functions.names import quoted_col

SPACE = r"\x20\x09-\x0D"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{SPACE}]"), "")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that handles null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        quoted_col(id_col).isNull().alias("anonymous"),
        quoted_col(id_col).alias("id"),
        xxhash64(quoted_col(text_col)).alias("digest"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, kind: str = "long") -> Column:
    """Sum a numeric array using an accumulator of data type ``kind``."""
    return aggregate(values, lit(0).cast(kind), lambda total, value: total + value)


def with_pushdown_barrier(table: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, preventing predicate pushdown from inlining them into filters."""
    fields = [value.alias(name) for name, value in columns.items()]
    return table.select("*", inline(array(struct(*fields))))


def pack_rows(table: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    row = struct(*(quoted_col(name).alias(name) for name in table.columns))
    return table.select(
        row.alias("row"), *(value.alias(name) for name, value in columns.items())
    )


def unpack_rows(table: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Undo :func:`pack_rows`. Each result replaces the column of the same name or is appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in table.schema["row"].dataType.names
    }
    columns.update({name.lower(): value.alias(name) for name, value in results.items()})
    return table.select(*columns.values())
