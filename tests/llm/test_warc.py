"""Round-trip tests for the WARC writer and reader. All pages are synthetic."""

import gzip
import io
import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, assert_equals_sql, generate_text, table
from tests.support import assert_same_rows, collect_rows
from tillbook.llm.warc import ARCHIVED_PAGES_SQL, archived_pages, read_warc, write_warc
from tillbook.llm.warc_format import GZIP_MAGIC, gzip_member, records_in_range

PAGES_SCHEMA = "page_id long, url string, html string"


class RemoteFile(io.BytesIO):
    """In-memory file that raises on a seek past EOF, like files on HDFS and S3."""

    def seek(self, *args):
        size = super().seek(0, io.SEEK_END)
        if super().seek(*args) > size:
            raise OSError("Cannot seek past the end of the file")
        return self.tell()


def read_in_splits(data, split_size):
    starts = range(0, len(data), split_size)
    return [
        record
        for start in starts
        for record in records_in_range(RemoteFile(data), start, start + split_size)
    ]


def round_trip(spark, output_dir, rows, **options):
    write_warc(table(spark, rows, PAGES_SCHEMA), str(output_dir), **options)
    return archived_pages(read_warc(spark, str(output_dir)))


@pytest.mark.usefixtures("spread_out")
def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\nContent-Length: 1\r\n\r\n",
        *["<p>hot</p>"] * 30,
    ]
    urls = [
        None,
        "http://a.example/é b\r\nWARC-Type: forged",
        *["http://a.example/"] * 40,
    ]
    pages_df = table(spark, list(zip(range(99), urls, bodies)), PAGES_SCHEMA)
    output_dir = str(tmp_path / "crawl 1%")
    write_warc(pages_df, output_dir)
    records_df = read_warc(spark, output_dir, split_bytes=5000)
    assert_equals_sql(archived_pages(records_df), ARCHIVED_PAGES_SQL, pages=pages_df)
    stored_payloads = collect_rows(
        records_df.filter("record_type = 'response'").select("payload")
    )
    assert_same_rows(stored_payloads, {((body or "").encode(),) for body in bodies})


def test_handles_duplicate_rows_null_ids_and_small_payloads(spark, tmp_path):
    rows = [
        (1, "", "same"),
        (1, "", "same"),
        (None, "", "same"),
        (2, "", "x"),
        (3, "", "x"),
    ]
    actual_df = round_trip(spark, tmp_path, rows, revisit_from_bytes=4).drop(
        "payload_digest"
    )
    responses = [
        (page_id, size, "response", None)
        for page_id, size in [(1, 4), (1, 4), (2, 1), (3, 1)]
    ]
    assert_same_rows(collect_rows(actual_df), [*responses, (None, 4, "revisit", 1)])


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, tmp_path / "new", []).count() == 0


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "earlier.warc.gz").touch()
    with pytest.raises(FileExistsError):
        round_trip(spark, tmp_path, [])


@pytest.mark.parametrize("size", [1, 2, 97, 4096, 10**6])
def test_reads_each_record_once_despite_gzip_magic_in_payloads(size):
    random_bytes = random.Random(0).randbytes(9000)
    payloads = [GZIP_MAGIC * 50, gzip.compress(b"not a record"), b"", random_bytes]
    data = b"".join(
        gzip_member({"WARC-Type": "resource"}, payload, level=0) for payload in payloads
    )
    assert [record.payload for record in read_in_splits(data, size)] == payloads
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(payloads)


@pytest.mark.parametrize("size", [1500, 20_000, 70_000, 10**7])
@pytest.mark.parametrize("inner_records", [3, 200])
def test_nested_archive_is_read_as_opaque_payload(size, inner_records):
    def build_archive(payloads):
        return b"".join(
            gzip_member({"WARC-Type": "resource"}, payload, level=0)
            for payload in payloads
        )

    random_payloads = [random.Random(seed).randbytes(1000) for seed in range(200)]
    inner_archive = build_archive(random_payloads[:inner_records])
    payloads = [*random_payloads, inner_archive, *random_payloads[:80], inner_archive]
    assert [
        record.payload for record in read_in_splits(build_archive(payloads), size)
    ] == payloads


@pytest.mark.parametrize("size", [50, 10**6])
def test_corrupt_records_do_not_affect_valid_records(size):
    payload = generate_text(1, 300).encode()
    member = gzip_member({"WARC-Type": "resource"}, payload)
    # Deliberately corrupted: an invalid checksum, garbage bytes and a truncated record.
    data = member[:-8] + bytes(8) + b"stray" + member + member[:-40]
    assert [record.payload for record in read_in_splits(data, size)] == [
        None,
        payload,
        None,
    ]
