"""Checkpoint a job run's outputs so that a restart can skip completed steps."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.concurrency import run_concurrently
from playtally.filesystem import exists, read_json_record, write_json_record
from playtally.sinks.files import write_csv, write_parquet
from playtally.sources.csv_tables import read_csv_lossless

_WRITERS = {"parquet": write_parquet, "csv": write_csv}

# Maps each output name to a DataFrame builder, called only if the output needs to be written.
Steps = Mapping[str, Callable[[], DataFrame]]


class StagingArea:
    """A staging directory with one subdirectory per output, for one ``attempt`` of run ``run_id``.

    An output is complete once its directory holds this run's success marker (``_receipt.json``).
    The marker is written after the data and removed with it on overwrite, so partial outputs and
    outputs of other runs are never treated as complete. ``partitioning`` maps each partitioned
    output to its partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run_id: str,
        attempt: int = 1,
        partitioning: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._partitioning = partitioning or {}
        self.path = path
        self.run_id = run_id
        self.attempt = attempt
        self._outputs: dict[str, DataFrame] = {}
        self._inputs_changed = False

    def produce(
        self, steps: Steps, file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Return the staged outputs for ``steps``, writing any incomplete ones concurrently.

        Each call is assumed to depend on the previous calls. Once an output has been written, all
        outputs of later calls are rewritten too.
        """
        pending_writes = {}
        for name in steps.keys() - self._outputs.keys():
            if self._inputs_changed or self.finished_by(name) is None:
                pending_writes[name] = partial(
                    self._write, name, steps[name], file_format
                )
            else:
                self._outputs[name] = self.read(name)
        self._inputs_changed |= bool(pending_writes)
        self._outputs.update(run_concurrently(self._spark, pending_writes))
        return {name: self._outputs[name] for name in steps}

    def once(self, name: str, action: Callable[[], None]) -> None:
        """Run an action with external side effects, unless this run has already completed it."""
        marker_path = f"{self.path}/_actions/{quote(self.run_id, safe='')}/{name}.json"
        if not exists(self._spark, marker_path):
            action()
            write_json_record(self._spark, marker_path, {"attempt": self.attempt})

    def finished_by(self, name: str) -> int | None:
        """Return the attempt of this run that completed an output, or ``None`` if incomplete."""
        marker = self._receipt(name)
        return marker and marker["attempt"]

    def read(self, name: str) -> DataFrame:
        """Read a completed output."""
        marker = self._receipt(name)
        if marker is None:
            raise FileNotFoundError(f"run {self.run_id} has not finished {name}")
        schema = StructType.fromJson(marker["schema"])
        output_dir = f"{self.path}/{name}"
        if marker["format"] == "csv":
            return read_csv_lossless(self._spark, output_dir, schema)
        return self._spark.read.schema(schema).parquet(output_dir)

    def _write(
        self, name: str, step: Callable[[], DataFrame], file_format: str
    ) -> DataFrame:
        staged_df = _WRITERS[file_format](
            step(), f"{self.path}/{name}", self._partitioning.get(name)
        )
        marker = {
            "run_id": self.run_id,
            "attempt": self.attempt,
            "format": file_format,
            "schema": staged_df.schema.jsonValue(),
        }
        write_json_record(self._spark, self._receipt_path(name), marker)
        return staged_df

    def _receipt(self, name: str) -> dict | None:
        marker = read_json_record(self._spark, self._receipt_path(name))
        return marker if marker and marker["run_id"] == self.run_id else None

    def _receipt_path(self, name: str) -> str:
        return f"{self.path}/{name}/_receipt.json"
