"""A table of mergeable aggregates that batches append to without rewriting existing data."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.filesystem import read_json_record, write_json_record
from playtally.schemas import empty_table
from playtally.sinks.files import write_parquet


class LayeredTable:
    """Partial aggregates in one Parquet directory (layer) per batch, merged on read by ``combine``.

    Each batch writes only its own rows. When ``max_layers`` is exceeded, the newest layers are
    compacted into one. An older layer is included only once the newer layers together have at least
    as many rows, so each row is rewritten a logarithmic number of times. A small manifest lists the
    active layers and is replaced last, so a failed write leaves the table unchanged. Directories
    that the manifest no longer references are reused.

    ``schema_ddl`` is the schema of the table before its first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        combine: Callable[[DataFrame], DataFrame],
        max_layers: int = 12,
    ):
        self._spark = spark
        self._path = path
        self._layout = schema_ddl
        self._combine = combine
        self._max_layers = max_layers

    def add(self, version: int, rows: DataFrame) -> None:
        """Append a batch. A version at or below the last committed one is skipped as a replay."""
        state = self._state()
        if state and version <= state["version"]:
            return
        layers = state["layers"] if state else []
        layers = [*layers, self._write(rows, beside=layers)]
        if len(layers) > self._max_layers:
            sizes = [self._scan([layer], rows.schema).count() for layer in layers]
            candidates = (
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            )
            compact_from = next(candidates, len(layers) - 2)
            compacted_df = self._combine(self._scan(layers[compact_from:], rows.schema))
            layers = [*layers[:compact_from], self._write(compacted_df, beside=layers)]
        manifest = {
            "version": version,
            "layers": layers,
            "schema": rows.schema.jsonValue(),
        }
        write_json_record(self._spark, f"{self._path}/_layers.json", manifest)

    def read(self) -> DataFrame:
        """Return the merged rows. Spark pushes filters on the keys below the aggregation."""
        if state := self._state():
            return self._combine(
                self._scan(state["layers"], StructType.fromJson(state["schema"]))
            )
        return empty_table(self._spark, self._layout)

    def parts(self) -> DataFrame:
        """Return the unmerged rows of all layers, for callers that do their own aggregation."""
        if state := self._state():
            return self._scan(state["layers"], StructType.fromJson(state["schema"]))
        return empty_table(self._spark, self._layout)

    def _state(self) -> dict | None:
        return read_json_record(self._spark, f"{self._path}/_layers.json")

    def _write(self, rows: DataFrame, beside: list[int]) -> int:
        unused_layer = next(layer for layer in itertools.count() if layer not in beside)
        write_parquet(rows, f"{self._path}/layer-{unused_layer}")
        return unused_layer

    def _scan(self, layers: list[int], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/layer-{n}" for n in layers)
        )
