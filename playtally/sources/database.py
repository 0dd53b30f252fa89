"""Read tables from a relational database over JDBC."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from numbers import Number

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType


@dataclass(frozen=True)
class Database:
    """Database connection settings. The JDBC driver jar must be on Spark's classpath.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``. Each table is read
    in up to ``connections`` range partitions of roughly equal row count. The partition column comes
    from ``split_columns`` and defaults to the first ID or integer column; choose an indexed key.
    Each partition is read in a separate transaction, so use a replica or read when there is little
    write activity.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    @classmethod
    def postgresql(
        cls, host: str, port: int, database: str, user: str, password: str, **settings
    ) -> Database:
        """Build the connection settings for a PostgreSQL server."""
        url = f"jdbc:postgresql://{host}:{port}/{database}"
        return cls(url, {"user": user, "password": password}, **settings)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` in full. Timestamps without a time zone are read as ``timestamp_ntz``."""
        unpartitioned_df = self._load(spark, dbtable=table)
        column_name = self.split_columns.get(table) or _infer_key_column(
            unpartitioned_df.schema
        )
        if column_name is None:
            return unpartitioned_df
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column = dialect.quoteIdentifier(column_name)
        bounds = [
            value if isinstance(value, Number) else dialect.compileValue(str(value))
            for value in self._quantiles(spark, table, column)
        ]
        if not bounds:
            return unpartitioned_df
        predicates = [
            f"{column} IS NULL OR {column} <= {bounds[0]}",
            *(
                f"{column} > {low} AND {column} <= {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} > {bounds[-1]}",
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def _quantiles(self, spark: SparkSession, table: str, column: str) -> list:
        """Return the distinct upper bounds of all but the last range, in database sort order."""
        (count,) = self._load(
            spark, query=f"SELECT COUNT({column}) AS n FROM {table}"
        ).first()
        sorted_query = (
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        )
        ranks = {
            math.ceil(count * i / self.connections) for i in range(1, self.connections)
        }
        queries = (
            f"{sorted_query} OFFSET {rank - 1} ROWS FETCH FIRST 1 ROW ONLY"
            for rank in sorted(ranks - {0})
        )
        rows = (
            row for query in queries for row in self._load(spark, query=query).collect()
        )
        return list(dict.fromkeys(value for (value,) in rows))

    def _options(self) -> dict[str, str]:
        # Without a fetch size, the PostgreSQL driver loads the entire result set at once.
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.properties}

    def _load(self, spark: SparkSession, **options: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, **self._options() | options)
            .load()
        )


def _infer_key_column(schema: StructType) -> str | None:
    """Return the first sortable column with an ID-like name, or else the first integer column."""
    id_columns = [
        column.name
        for column in schema
        if f"_{column.name}".lower().endswith(("_id", " id"))
        and "LOB" not in column.metadata.get("jdbcClientType", "").upper()
    ]
    int_columns = [
        column.name for column in schema if isinstance(column.dataType, IntegralType)
    ]
    return next(iter(id_columns + int_columns), None)
