"""Write pages as WARC archives, read archives, and assemble their records into captures.

Spark's writers cannot produce one gzip member per record, so tasks stream files through PyArrow
filesystems. For object stores, these read credentials from the executor environment.
"""

from __future__ import annotations

import io
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    explode,
    length,
    lit,
    lpad,
    md5,
    sha1,
    sort_array,
    struct,
    to_json,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.filesystem import exists, make_folder, qualified_uri
from playtally.functions.names import quoted_col
from playtally.llm.batches import slice_batches
from playtally.llm.expressions import let
from playtally.llm.warc_records import RECORD_SCHEMA, build_gzip_record, parse_records
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize

_CAPTURE_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 4 << 20
_RECORDS_PER_BATCH = 5_000


def payload_digest(payload: Column) -> Column:
    """Compute the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""

    def to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(hex_digest.substr(i, 10), 16, 32), 8, "0")
            for i in range(1, 41, 10)
        )
        base32hex_alphabet = string.digits + string.ascii_uppercase[:22]
        return translate(
            concat(*groups), base32hex_alphabet, string.ascii_uppercase + "234567"
        )

    return let(sha1(payload), to_base32)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> int:
    """Write one capture per row to ``folder``, which must not exist, and return the count.

    A capture consists of a request, a response and a metadata record with the ``page-id``. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets the
    response, and the others get a revisit record that refers to it. Null ids sort lowest, and ties
    are broken by a hash of the URL. Rows with the same id, URL and HTML produce identical records,
    written once per row.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Other
    columns are ignored, and empty input leaves the folder empty. Each task commits one finished
    ``.warc.gz`` by renaming it, so a retry overwrites the output of a lost executor.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"archives go into a new folder, but {folder} exists")
    make_folder(spark, folder)

    payload = coalesce(quoted_col(html_col), lit("")).cast("binary")
    captures = pages.select(
        quoted_col(id_col).alias("page_id"),
        quoted_col(url_col).cast("binary").alias("url"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    ).withColumn("name", md5(to_json(struct(lit(folder), "page_id", "url", "digest"))))
    originals = materialize(
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "name"))["name"].alias("original"),
            count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n"),
        "originals",
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(_write_archive, qualified_uri(spark, folder), date)
    counts = lookup_join(captures, originals, "digest", "left").mapInArrow(
        write_partition, "captures long"
    )
    return counts.agg(F.sum("captures")).first()[0] or 0


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one row per record.

    Files are streamed, so they can be any size. A corrupt file fails the job with an error that
    names the file.
    """
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("_metadata.file_path").mapInArrow(
        _read_archive_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``records`` must have the ``record_type``, ``record_id`` and ``concurrent_to`` columns from
    :func:`read_records`. All input columns are nested in the three record columns. ``response`` is
    a response, revisit or resource record. Each request or metadata record is assigned to the
    nearest capture by WARC-Concurrent-To links, followed to any depth, in either direction and
    across files. Ties go to the smaller id. A record with no reachable capture gets its own row
    with a null ``response``.

    Duplicate responses each produce a row, while other records are deduplicated. Other record types
    are not part of any capture. Payloads are shuffled, so reduce them to what is needed first.
    """
    materialized = materialize(records, "records")
    nested = materialized.select(
        _compact_record_id("record_id").alias("node"), struct("*").alias("record")
    )
    kind = col("record.record_type")
    responses = nested.where(kind.isin(*_CAPTURE_TYPES)).select(
        "node",
        col("record.record_id").alias("capture_id"),
        col("record").alias("response"),
    )

    def collect_records(record_type: str) -> Column:
        return sort_array(collect_set(when(kind == record_type, col("record"))))

    related_records = (
        nested.where(kind.isin("request", "metadata"))
        .join(
            _nearest_captures(materialized, responses.drop("response")), "node", "left"
        )
        .groupBy(coalesce("capture_id", "record.record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    return (
        responses.drop("node")
        .join(related_records, "capture_id", "full")
        .withColumns(
            {name: coalesce(name, array()) for name in ("requests", "metadata")}
        )
    )


def _compact_record_id(id_col: str) -> Column:
    """Hash a record id to 16 bytes, about a third of its original size."""
    return unhex(md5(id_col))


def _nearest_captures(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Find the nearest ``capture_id`` for each ``node`` using breadth-first search."""
    edges = records.select("record_id", explode("concurrent_to").alias("other"))
    edges = edges.select(
        _compact_record_id("record_id").alias("node"),
        _compact_record_id("other").alias("near"),
    )
    edges = edges.union(edges.select("near", "node"))
    # Deduplicate both sides so that duplicate captures do not multiply rows in the join.
    pending = materialize(edges.join(captures, "node", "left_anti").distinct(), "links")
    frontier = captures.distinct()
    levels = [captures.limit(0)]

    while not pending.isEmpty():
        neighbors = frontier.withColumnRenamed("node", "near").join(pending, "near")
        nearest = neighbors.groupBy("node").agg(F.min("capture_id").alias("capture_id"))
        frontier = materialize(nearest, "reached")
        if frontier.isEmpty():
            break
        levels.append(frontier)
        pending = materialize(pending.join(frontier, "node", "left_anti"), "links")
    return reduce(DataFrame.unionByName, levels)


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` that a revisit refers to."""
    materialized = materialize(captures, "captures").withColumn(
        "refers_to", col("response.refers_to")
    )
    revisits = materialized.where("refers_to IS NOT NULL")
    originals = (
        materialized.select(
            col("capture_id").alias("refers_to"),
            struct("response", "metadata").alias("original"),
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = lookup_join(revisits, originals, "refers_to", "left")
    non_revisits = materialized.where("refers_to IS NULL")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop(
        "refers_to"
    )


def _write_archive(
    folder_uri: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches, "payload")
    if (first := next(slices, None)) is None:
        return
    filesystem, folder = FileSystem.from_uri(folder_uri)
    task = TaskContext.get()
    temp_path = f"{folder}/.attempt-{task.taskAttemptId()}"
    n_captures = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for batch in chain([first], slices):
            file.writelines(
                _build_capture_records(date, **page) for page in batch.to_pylist()
            )
            n_captures += len(batch)
    filesystem.move(temp_path, f"{folder}/pages-{task.partitionId():06d}.warc.gz")
    yield pa.record_batch({"captures": [n_captures]})


def _build_capture_records(
    date: str,
    page_id: object,
    url: bytes | None,
    payload: bytes,
    digest: str,
    name: str,
    original: str | None,
) -> bytes:
    """Serialize the request, response (or revisit) and metadata records for one page."""

    def format_record_id(capture_hash: str, part: int) -> str:
        groups = (
            capture_hash[:8],
            capture_hash[8:12],
            f"8{capture_hash[12:15]}",
            f"8{part}{capture_hash[15:17]}",
        )
        return f"<urn:uuid:{'-'.join(groups)}-{capture_hash[17:29]}>"

    def build_record(
        part: int, record_type: str, content_type: str, block: bytes, extra_fields: dict
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": format_record_id(name, part),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return build_gzip_record(fields | extra_fields, block)

    uri = quote(url or b"about:blank", safe=string.punctuation)
    host, _, target = uri.partition("://")[2].partition("#")[0].partition("/")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    http_head = _RESPONSE_HEAD % len(payload)
    metadata = "" if page_id is None else f"page-id: {quote(str(page_id))}\r\n"
    concurrent_to = {"WARC-Concurrent-To": format_record_id(name, 0)}
    response_type = "response"
    response_fields = {"WARC-Payload-Digest": f"sha1:{digest}"}
    if original not in (None, name):
        response_type, payload = "revisit", b""
        response_fields |= {
            "WARC-Refers-To": format_record_id(original, 0),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    return (
        build_record(
            1,
            "request",
            "application/http; msgtype=request",
            request.encode(),
            concurrent_to,
        )
        + build_record(
            0,
            response_type,
            "application/http; msgtype=response",
            http_head + payload,
            response_fields,
        )
        + build_record(
            2, "metadata", "application/warc-fields", metadata.encode(), concurrent_to
        )
    )


def _read_archive_batches(
    listings: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in chain.from_iterable(
        listing.column(0).to_pylist() for listing in listings
    ):
        for record in _read_archive(uri):
            records.append(record)
            buffered_bytes += len(record["payload"])
            if buffered_bytes >= _BUFFER_BYTES or len(records) >= _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _read_archive(uri: str) -> Iterator[dict]:
    filesystem, path = FileSystem.from_uri(uri)
    try:
        with filesystem.open_input_stream(path, compression="detect") as file:
            yield from parse_records(io.BufferedReader(file, _BUFFER_BYTES))
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read the archive {uri}: {error}") from error
