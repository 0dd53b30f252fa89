"""Quote and normalise column names from databases and file headers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lower, octet_length, translate, when


def quoted_col(name: str) -> Column:
    """Reference a column by its literal ``name``, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_name(name: str) -> str:
    """Lowercase ``name`` and replace each space with an underscore, without trimming."""
    return name.lower().replace(" ", "_")


def normalize_name_col(text: Column) -> Column:
    """Normalise the values of a string column in the same way as :func:`normalize_name`."""
    # An executor's first lower() call loads the Unicode case tables, so avoid it for ASCII names.
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, translate(text, ascii_uppercase, ascii_lowercase))
    return translate(lowercased.otherwise(lower(text)), " ", "_")
