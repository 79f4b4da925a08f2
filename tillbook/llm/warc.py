"""WARC I/O: a writer that deduplicates payloads and a splittable reader for gzipped archives.

Gzip is not splittable, so a file is normally read by one task. In a ``.warc.gz`` every record is a
separate gzip member. A task therefore scans its byte range for the gzip magic bytes, accepts a
candidate if it decompresses to a WARC header, and reads every record that starts in the range, even
if it ends past it. Tasks open files through PyArrow, which supports local, HDFS, S3 and GCS paths.
"""

from __future__ import annotations

import io
import itertools
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, sequence, sha2

from tillbook.llm.batches import map_rows
from tillbook.llm.columns import null_to_empty
from tillbook.llm.warc_format import gzip_member, payload_digest, records_in_range
from tillbook.operators.joins import lookup
from tillbook.sources import files
from tillbook.workspace import stage

SPLIT_BYTES = 8 << 20
_READ_AHEAD = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string,"
    " headers map<string,string>, payload binary, payload_digest string, intact boolean"
)

ARCHIVED_PAGES_SQL = """
WITH digests AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(hex, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)]
           FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM digests
"""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    revisit_from_bytes: int = 0,
    fetched_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the
    largest id is the response and the others are revisits of it; null ids sort first. Duplicate
    rows produce duplicate records. Null html becomes an empty payload, long html is not truncated,
    and the header for a null url or id is omitted. Other columns are ignored, and empty input
    produces an empty directory.

    Each file is written to a temporary path and renamed once complete, so a failed or retried task
    leaves no partial or duplicate archive. Returns each file's ``path`` and number of ``records``.
    """
    spark = pages.sparkSession
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, output_dir)
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    hadoop_fs.mkdirs(hadoop_path)
    output_uri = hadoop_fs.makeQualified(hadoop_path).toString()

    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    ).withColumn("content_key", sha2("payload", 256))
    responses = (
        payloads.filter(length("payload") >= revisit_from_bytes)
        .groupBy("content_key")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    records = lookup(payloads, stage(responses, "responses"), "content_key")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        fs, dir_path = _resolve_filesystem(output_uri)
        temp_path = f"{dir_path}/.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_AHEAD
        ) as out:
            for count, row in enumerate(itertools.chain([first_row], rows), start=1):
                out.write(_build_page_record(fetched_at, **row))
        fs.move(temp_path, f"{dir_path}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{output_uri}/{file_name}"], "records": [count]}
        )

    return stage(
        records.mapInArrow(write_partition, "path string, records long"), "archives"
    )


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from a ``.warc.gz`` file or a directory of them, regardless of split size.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, all ``headers``
    keyed by lowercase name, the ``payload``, its recomputed ``payload_digest``, and ``intact``. A
    record that is truncated, fails its checksum or does not match its declared length is not intact
    and has a null payload; reading continues after it. Bytes outside any record are skipped, and an
    archive nested in a payload is not unpacked.
    """
    warc_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = warc_files.filter("length > 0").select(
        "path", explode(offsets).alias("start")
    )

    def read_split(uri: str, start: int) -> Iterator[tuple]:
        fs, file_path = _resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_file(file_path), _READ_AHEAD) as stream:
            for record in records_in_range(stream, start, start + split_bytes):
                fields = map(
                    record.headers.get,
                    ("warc-type", "warc-record-id", "warc-target-uri"),
                )
                payload = record.payload
                digest = None if payload is None else payload_digest(payload)
                yield uri, record.offset, *fields, record.headers, payload, digest, bool(
                    digest
                )

    return map_rows(
        splits.repartition(max(splits.count(), 1)), read_split, _RECORDS_SCHEMA
    )


def archived_pages(records: DataFrame) -> DataFrame:
    """Resolve each response and revisit record written by :func:`write_warc` to its payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for a revisit,
    the id of the page that it ``refers_to``. Size and digest are computed from the bytes read back,
    and are null if the response is missing or corrupt.
    """
    index = stage(
        records.filter(col("record_type").isin("response", "revisit")).select(
            col("headers")["page-id"].cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            coalesce(col("headers")["warc-refers-to"], "record_id").alias("response"),
        ),
        "records",
    )
    responses = index.filter("record_type = 'response'")
    revisits = index.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    targets = (
        responses.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    resolved = lookup(revisits, targets, "response")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def _build_page_record(
    fetched_at: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content_key: str,
    response_id: int | None,
) -> bytes:
    def build_record_id(target_page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}/{content_key}').urn}>"
        )

    is_revisit = response_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": fetched_at,
        "WARC-Target-URI": url and quote(url, safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(response_id) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return gzip_member(headers, http_headers if is_revisit else http_headers + payload)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe=':/@')}"
    )
