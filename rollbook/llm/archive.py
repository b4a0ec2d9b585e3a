"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores the deduplicated payloads in
a few shards, keyed by their SHA-256 (``address``). ``headers`` stores each record's exact ``head``
and its payload address. Joining the two restores the original records byte for byte.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.columns import pack_into_struct
from rollbook.llm.warc import sha1_hex_to_base32, header_field, write_warc
from rollbook.operators.joins import skew_join, join_group_aggregates
from rollbook.sources.scratch import materialize, eager_shuffle_cleanup

PAGE_FIELD = "WARC-Page-ID"
SHARDS = 4

_PAYLOAD_SCHEMA = "address string, payload binary, shard int"
_SHARD_SQL = f"pmod(hash(address), {SHARDS})"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = r"[^\x21-\x7E]"


class CorruptArchiveError(RuntimeError):
    """Raised when an address does not map to exactly one payload."""


def archive_records(records: DataFrame, path: str) -> None:
    """Write ``records`` (head, payload, ...) to a new archive, treating null payloads as empty."""
    rows = pack_into_struct(records).selectExpr(
        "doc", "coalesce(doc.payload, X'') AS payload"
    )
    address = F.expr("IF(payload = X'', NULL, sha2(payload, 256)) AS address")
    _write_archive(
        rows.select(F.col("doc").dropFields("payload").alias("doc"), address),
        rows,
        path,
    )


def archive_pages(
    pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write ``pages`` (page_id, url, html) to a new archive, one record per page.

    Among pages with the same payload, the one with the largest id becomes the response and the rest
    become revisit records that refer to it. Null html is treated as empty, a null url becomes
    ``about:blank``, and url characters that are unsafe in a header are percent-encoded. Null ids
    sort first. Duplicate rows produce duplicate records, so all rows tied for the largest id are
    responses. Long pages are never split or truncated. Other columns are ignored, and empty input
    produces an empty archive.
    """
    bodies = pages.selectExpr(
        "bigint(page_id)", "url", "binary(coalesce(html, '')) AS payload"
    )
    metadata = bodies.selectExpr(
        "page_id",
        f"{_percent_encode('url')} AS url",
        "octet_length(payload) AS size",
        "sha1(payload) AS sha1",
        "sha2(payload, 256) AS address",
    )
    uuid = """regexp_replace(md5(to_json(struct(page_id, url, address))),
                             '(.{8})(.{4}).(.{3}).(.{3})(.+)', '$1-$2-3$3-8$4-$5')"""
    with_record_ids = materialize(metadata, "pages").selectExpr(
        "* EXCEPT (url)",
        "coalesce(nullif(url, ''), 'about:blank') AS uri",
        f"concat('<urn:uuid:', {uuid}, '>') AS record_id",
    )
    response = F.expr("max(struct(page_id, record_id, uri)) AS response")
    with_revisit_flag = join_group_aggregates(
        with_record_ids, ["address"], response
    ).selectExpr("*", "page_id IS DISTINCT FROM response.page_id AS revisit")
    headers = with_revisit_flag.withColumn(
        "captured_at", F.lit(captured_at)
    ).selectExpr(
        f"struct({_page_headers_sql()} AS head) AS doc",
        "IF(revisit OR size = 0, NULL, address) AS address",
    )
    _write_archive(headers, bodies, path)


def restore_records(
    spark: SparkSession, path: str, shard: int | None = None
) -> DataFrame:
    """Read the records of an archive, or of one ``shard``, with all their original columns.

    Every payload is verified against its address. A corrupt or missing payload fails the job.
    """
    headers = spark.read.parquet(f"{path}/headers")
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    if shard is not None:
        headers = headers.filter(f"{_SHARD_SQL} = {shard}")
        payloads = payloads.filter(f"shard = {shard}")
    verify_sql = "IF(sha2(payload, 256) = address, payload, NULL)"
    verified_payloads = payloads.selectExpr("address", f"{verify_sql} AS bytes")
    error_sql = "raise_error(concat('the payload ', address, ' is damaged or missing'))"
    return skew_join(headers, verified_payloads, ["address"], "left").selectExpr(
        "doc.*", f"IF(address IS NULL, X'', coalesce(bytes, {error_sql})) AS payload"
    )


def export_archive(spark: SparkSession, path: str, folder: str) -> int:
    """Export an archive as WARC files and return the number of records written.

    Shards are processed sequentially, so each shuffle holds only a fraction of the payloads.
    """
    return sum(
        write_warc(restore_records(spark, path, shard), folder, prefix=f"shard{shard}")
        for shard in range(SHARDS)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from the response and revisit ``records``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base-32 SHA-1), ``record_type``,
    ``refers_to`` (the page a revisit refers to) and ``url``. Size and digest are computed from the
    response payload, and are null for a revisit whose response is missing from ``records``.
    """
    fields = {
        "page_id": PAGE_FIELD,
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "response_id": "WARC-Refers-To",
        "url": "WARC-Target-URI",
    }
    metadata = records.selectExpr(
        *[f"{header_field('head', field)} AS {name}" for name, field in fields.items()],
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS sha1",
    ).withColumn("page_id", F.expr("try_cast(page_id AS bigint)"))
    metadata = materialize(metadata, "records")
    responses = metadata.filter("record_type = 'response'")
    originals = responses.groupBy(F.expr("record_id AS response_id")).agg(
        F.expr("max(struct(page_id AS refers_to, payload_bytes, sha1)) AS original")
    )
    revisits = metadata.filter("record_type = 'revisit'").drop("payload_bytes", "sha1")
    resolved = skew_join(revisits, originals, ["response_id"], "left").select(
        "*", "original.*"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        f"{sha1_hex_to_base32('sha1')} AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def _write_archive(headers: DataFrame, bodies: DataFrame, path: str) -> None:
    """Write both tables, deduplicating payloads by content so that hash collisions are detected."""
    spark = headers.sparkSession
    distinct = bodies.select("payload").distinct()
    payloads = distinct.selectExpr(
        "sha2(payload, 256) AS address", "payload", f"{_SHARD_SQL} AS shard"
    )
    with eager_shuffle_cleanup(spark):
        payloads.write.parquet(
            f"{path}/payloads", partitionBy="shard", compression="zstd"
        )
        stored = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
        if collision := stored.groupBy("address").count().filter("count > 1").first():
            raise CorruptArchiveError(
                f"different payloads have the address {collision.address}"
            )
        # Write the headers last, so their presence marks the archive as complete.
        headers.write.parquet(f"{path}/headers", compression="zstd")


def _percent_encode(url: str) -> str:
    encoded = (
        f"IF(c RLIKE r'{_UNSAFE_IN_URI}', regexp_replace(hex(c), '(..)', '%$1'), c)"
    )
    characters = f"transform(split({url}, ''), c -> {encoded})"
    return f"IF({url} RLIKE r'{_UNSAFE_IN_URI}', array_join({characters}, ''), {url})"


def _page_headers_sql() -> str:
    """Return SQL for a page's WARC and HTTP headers, omitting fields with null values."""
    http = r"""concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n',
                      'Content-Length: ', size, '\r\n\r\n')"""
    fields = {
        "WARC-Type": "IF(revisit, 'revisit', 'response')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "captured_at",
        "WARC-Target-URI": "uri",
        PAGE_FIELD: "page_id",
        "WARC-Payload-Digest": f"concat('sha1:', {sha1_hex_to_base32('sha1')})",
        "WARC-Profile": f"IF(revisit, '{_REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": "IF(revisit, response.record_id, NULL)",
        "WARC-Refers-To-Target-URI": "IF(revisit, response.uri, NULL)",
        "WARC-Refers-To-Date": "IF(revisit, captured_at, NULL)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"length({http}) + IF(revisit, 0, size)",
    }
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return rf"binary(concat_ws('\r\n', 'WARC/1.1', {lines}, '', {http}))"
