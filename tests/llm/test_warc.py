import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from playtally.llm import jobs, warc
from playtally.llm.warc_records import build_gzip_record
from tests.llm.corpus import sample_rows, with_clashing_columns
from tests.support import sample_dir, make_table

PAGE_SCHEMA = "page_id long, url string, html string"


def reference_captures(pages):
    canonical_ids = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is not None, page[0])
    ):
        canonical_ids[html or ""] = page_id
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = canonical_ids[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield (page_id, len(payload), digest, *type_and_ref)


def test_sample_pages_round_trip(spark):
    pages = [tuple(page.values()) for page in sample_rows("pages")]
    actual = jobs.archived_pages(spark, sample_dir("sf0.01")).collect()
    assert Counter(actual) == Counter(reference_captures(pages))


def test_edge_case_pages_and_duplicate_payloads_round_trip(
    spark, tmp_path, no_broadcast
):
    # Synthetic page content that mimics a WARC record.
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [(i, f"http://example.com/{i}", "<p>copy</p>") for i in range(100, 400)]
    pages += [
        (1, None, None),
        (2, "", ""),
        (None, "http://example.com/", ""),
        (3, "http://example.com/é \r\nWARC-Type: fake", forged_record + "\x00é"),
        (4, "http://example.com/long", "𝄞" * 3_000_000),
        (5, "http://example.com/twice", "twice"),
        (5, "http://example.com/twice", "twice"),
    ]
    with_clashing_columns(make_table(spark, PAGE_SCHEMA, pages)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = jobs.archived_pages(
        spark, str(tmp_path), f"{tmp_path}/the archives"
    ).collect()
    assert Counter(actual) == Counter(reference_captures(pages))


def test_each_record_is_a_gzip_member(spark, tmp_path):
    pages = make_table(spark, PAGE_SCHEMA, [(7, "http://example.com/a?b", "<p>é</p>")])
    assert warc.write_archives(pages, f"{tmp_path}/out") == 1
    (archive,) = (tmp_path / "out").iterdir()
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 3 and all(
        record.startswith(b"WARC/1.1\r\n") for record in members
    )
    assert b"GET /a?b HTTP/1.1\r\nHost: example.com" in members[0]
    assert members[1].endswith("<p>é</p>\r\n\r\n".encode())
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, f"{tmp_path}/out")


def test_assembly_follows_links_in_any_direction_across_files(spark, tmp_path):
    def make_record(record_type, record_id, *concurrent_to):
        link_headers = dict(
            zip(("WARC-Concurrent-To", "warc-concurrent-to"), concurrent_to)
        )
        return build_gzip_record(
            {"WARC-Type": record_type, "WARC-Record-ID": record_id} | link_headers,
            b"block",
        )

    first_file_records = [
        make_record("warcinfo", "info"),
        make_record("response", "a", "a-request"),
        make_record("request", "b-request", "\r\n  b"),
        make_record("metadata", "a-note", "a", "a-request"),
        make_record("request", "lost", "nowhere"),
    ]
    second_file_records = [
        make_record("metadata", "b-note", "b-request"),
        make_record("metadata", "b-other", "b"),
        make_record("revisit", "b"),
        make_record("request", "a-request"),
        make_record("resource", "c"),
    ]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc").write_bytes(
        gzip.decompress(b"".join(second_file_records))
    )
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    ids = captures.select(
        "capture_id", "response.record_id", "requests.record_id", "metadata.record_id"
    )
    assert sorted(ids.collect()) == [
        ("a", "a", ["a-request"], ["a-note"]),
        ("b", "b", ["b-request"], ["b-note", "b-other"]),
        ("c", "c", [], []),
        ("lost", None, ["lost"], []),
    ]


def test_assembly_follows_chains_of_any_length(spark):
    chain = ["a", *(f"note-{i}" for i in range(7)), "b"]
    rows = [("response", "a", []), ("response", "b", ["note-6"])]
    rows += [
        ("metadata", record_id, [prev_id])
        for prev_id, record_id in zip(chain, chain[1:-1])
    ]
    rows += [("metadata", "x", ["y"]), ("metadata", "y", ["x"])]
    schema = "record_type string, record_id string, concurrent_to array<string>"
    captures = warc.assemble_captures(make_table(spark, schema, rows))
    ids = captures.select("capture_id", "response.record_id", "metadata.record_id")
    assert sorted(ids.collect()) == [
        ("a", "a", chain[1:5]),
        ("b", "b", chain[5:8]),
        ("x", None, ["x"]),
        ("y", None, ["y"]),
    ]


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    record = gzip.decompress(build_gzip_record({"WARC-Type": "resource"}, b"x" * 50))
    (tmp_path / "cut.warc").write_bytes(record[:-20])
    with pytest.raises(Exception, match="cut.warc"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_table(spark, PAGE_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archived_pages(spark, str(tmp_path)).count() == 0
