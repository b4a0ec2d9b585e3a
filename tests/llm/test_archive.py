import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.llm.archive import (
    CorruptArchiveError,
    archive_pages,
    archive_records,
    export_archive,
    build_page_index,
    restore_records,
)
from rollbook.llm.warc import read_warc, split_records, write_warc
from rollbook.operators.schema import create_inline_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


# Synthetic records with irregular headers and a payload that looks like a WARC record.
BODY = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n"
HTTP = b"WARC-Type: response\r\nContent-Type:application/http;msgtype=response"
RECORDS = [
    make_warc_record(
        b"WARC-Type: warcinfo\r\nX-Folded: one\r\n\ttwo \xff", b"software: none\r\n"
    ),
    make_warc_record(HTTP, b"HTTP/1.0 200 OK\r\nServer:  a\r\n\r\n" + BODY),
    make_warc_record(HTTP, b"HTTP/1.1 404 Gone\r\n\r\n" + BODY),
    make_warc_record(b"WARC-Type: resource", BODY),
    make_warc_record(b"WARC-Type: metadata", b""),
]


def round_trip_warc(spark, pages_df, folder):
    archive_pages(pages_df, f"{folder}/archive")
    assert (
        export_archive(spark, f"{folder}/archive", f"{folder}/warc") == pages_df.count()
    )
    return build_page_index(read_warc(spark, f"{folder}/warc"))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl")
    (folder / "in").mkdir()
    (folder / "in/a.warc").write_bytes(b"".join(RECORDS))
    (folder / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    archive_records(
        with_conflicting_columns(read_warc(spark, f"{folder}/in"), "address"),
        f"{folder}/archive",
    )
    return f"{folder}/archive"


def test_round_trip_preserves_bytes_and_deduplicates_payloads(spark, archive, tmp_path):
    payloads = rows(spark.read.parquet(f"{archive}/payloads"), "address", "payload")
    assert (
        payloads.count((hashlib.sha256(BODY).hexdigest(), BODY)) == 1
        and len(payloads) == 3
    )
    restored_df = (
        restore_records(spark, archive)
        .coalesce(1)
        .sortWithinPartitions("file", "record_no")
    )
    assert write_warc(restored_df, str(tmp_path)) == 10
    (output_file,) = tmp_path.iterdir()
    assert gzip.decompress(output_file.read_bytes()) == b"".join(RECORDS * 2)
    with pytest.raises(FileExistsError):
        write_warc(restored_df, str(tmp_path))


@pytest.mark.parametrize(
    "column, damaged", [("payload", "X'00'"), ("address", "'elsewhere'")]
)
def test_restore_raises_on_corrupt_or_missing_payload(
    spark, archive, tmp_path, column, damaged
):
    spark.read.parquet(f"{archive}/headers").write.parquet(f"{tmp_path}/headers")
    payloads_df = spark.read.parquet(f"{archive}/payloads").withColumn(
        column, F.expr(damaged)
    )
    payloads_df.write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="damaged or missing"):
        restore_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "data", [RECORDS[1][:-9], RECORDS[1][:30], RECORDS[1] + b"stray\r\n"]
)
def test_rejects_malformed_warc_file(data):
    with pytest.raises(ValueError):
        list(split_records(io.BytesIO(data)))


def test_highest_page_id_per_payload_is_the_response_record(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        "<p>é</p>" * 400_000,
        "one",
    ]
    pages = [(n, f"http://example.org/{n}", body) for n, body in enumerate(bodies, -3)]
    pages += [pages[-1], pages[3], (None, None, "one"), (None, "", "only this")]
    expected = Counter()
    for page_id, _, body in pages:
        payload = (body or "").encode()
        matching_ids = [
            n
            for n, _, other_body in pages
            if (other_body or "") == (body or "") and n is not None
        ]
        response_id = max(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        expected[(page_id, len(payload), digest, *type_and_reference)] += 1
    pages_df = with_conflicting_columns(
        create_inline_table(spark, pages, PAGE_SCHEMA), "payload", "size"
    )
    assert (
        Counter(rows(round_trip_warc(spark, pages_df, tmp_path).drop("url")))
        == expected
    )


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    # The first URL is a synthetic header injection attempt.
    pages = [(1, "http://example.org/é😀\r\nWARC-Type: revisit", "a"), (2, None, "b")]
    index_df = round_trip_warc(
        spark, create_inline_table(spark, pages, PAGE_SCHEMA), tmp_path
    )
    assert rows(index_df, "record_type", "url") == [
        ("response", "about:blank"),
        ("response", "http://example.org/%C3%A9%F0%9F%98%80%0D%0AWARC-Type:%20revisit"),
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert round_trip_warc(
        spark, create_inline_table(spark, [], PAGE_SCHEMA), tmp_path
    ).isEmpty()


def test_rejects_payload_hash_collision(spark, tmp_path):
    # Stub sha2 in an isolated session so that every payload hashes to the same address.
    session = spark.newSession()
    session.udf.register("sha2", lambda payload, bits: "0" * 64)
    records_df = create_inline_table(
        session, [(b"", b"one"), (b"", b"two")], "head binary, payload binary"
    )
    with pytest.raises(CorruptArchiveError, match="different payloads"):
        archive_records(records_df, f"{tmp_path}/archive")
    assert not (tmp_path / "archive/headers").exists()
