"""Tests that the Spark and Python implementations of name normalization match."""

from pyspark.sql.functions import col

from playtally.functions.names import normalize_name, normalize_name_col
from tests.support import make_table


def test_normalize_name_col_matches_normalize_name_for_unicode(spark):
    names = [
        "User ID",
        " Device.Name ",
        "",
        "ÉCOUTE Date",
        "Время",
        "İD",
        "ΟΔΟΣ",
        "曲 ID",
    ]
    names_df = make_table(spark, "name string", [(name,) for name in [*names, None]])
    actual = dict(names_df.select("name", normalize_name_col(col("name"))).collect())
    assert actual == {None: None, **{name: normalize_name(name) for name in names}}
