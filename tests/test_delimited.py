"""Tests for reading and writing delimited files. All file contents are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, logged_events, collect_rows, read_csv_output
from tillbook.operators.frames import create_small_df
from tillbook.session import session_settings
from tillbook.sources.delimited import (
    publish_report,
    read_csv,
    read_delimited,
    write_csv,
)
from tillbook.sources.inference import with_inferred_types
from tillbook.sources.lines import assemble_records, fields
from tillbook.sources.marketplace import Marketplace

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
SPECIAL_CHAR_TEXT = st.text('a"\\,; \t\r\n#é📦', min_size=1, max_size=8)
SPECIAL_CHAR_ROWS = st.lists(
    st.tuples(*[st.none() | SPECIAL_CHAR_TEXT] * 3), min_size=80, max_size=120
)
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def to_export_text(rows, line_ending="\n"):
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", lineterminator=line_ending)
    writer.writerows([("A", "B", "C"), *rows])
    return buffer.getvalue()


def parse_export_text(spark, text, lines_per_block):
    line_rows = [
        ("f", line_no, line) for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    lines_df = create_small_df(spark, line_rows[::-1], LINES_SCHEMA)
    records_df = assemble_records(lines_df, lines_per_block=lines_per_block).orderBy(
        "line_no"
    )
    return collect_rows(
        records_df.select(fields("record_text", "abc").alias("r")).select("r.*")
    )


def test_cleans_headers_and_preserves_values(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "\ufeff Order_ID ;Pri\ufeffce \ufeff\n o1 ;#N/A\n\no2\n;1;surplus\n", "utf-8"
    )
    df = read_delimited(spark, str(path))
    assert df.columns == ["Order_ID", "Price"]
    assert collect_rows(df) == [(" o1 ", "#N/A"), ("o2", None), (None, "1")]


def test_rejects_duplicate_column_names_after_cleaning(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id; ID \n1;2\n")
    with pytest.raises(ValueError, match="collide"):
        read_delimited(spark, str(tmp_path))


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "Products.csv").write_text("Product_ID\np1\n")
    with pytest.raises(ValueError, match="product_weight_gr"):
        Marketplace.from_delimited(spark, str(tmp_path)).products.count()


def test_quoted_newlines_split_records_only_when_multi_line_is_disabled(
    spark, tmp_path
):
    (tmp_path / "export.csv").write_text('id;text\n1;"two\nlines"\n')
    assert collect_rows(read_delimited(spark, str(tmp_path))) == [("1", "two\nlines")]
    assert read_delimited(spark, str(tmp_path), multi_line=False).count() == 2


@few_examples
@given(SPECIAL_CHAR_ROWS)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, rows):
    output_dir = str(tmp_path_factory.mktemp("saved"))
    df = create_small_df(
        spark, [*rows, (None, None, None)], "a string, b string, c string"
    )
    write_csv(df, output_dir)
    assert_same_rows(
        collect_rows(read_csv(spark, output_dir, df.schema)), collect_rows(df)
    )


@few_examples
@given(SPECIAL_CHAR_ROWS, st.sampled_from(["\n", "\r\n", "\r"]))
def test_reads_large_file_across_input_splits(spark, tmp_path_factory, rows, line_end):
    path = tmp_path_factory.mktemp("large") / "export.csv"
    path.write_bytes(to_export_text(rows, line_end).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        df = read_delimited(spark, str(path))
        assert_same_rows(collect_rows(df), rows)


@few_examples
@given(SPECIAL_CHAR_ROWS, st.sampled_from([1, 2, 7]))
def test_records_are_assembled_across_blocks(spark, rows, lines_per_block):
    assert parse_export_text(spark, to_export_text(rows), lines_per_block)[1:] == rows


def test_unescaped_and_unclosed_quotes_affect_only_their_own_line(spark):
    text = '1;5" nail;x\n2;"two\n\nparts";y\n3;12";z\n4;"never closed\n5;b;c'
    assert parse_export_text(spark, text, 2) == [
        ("1", '5" nail', "x"),
        ("2", "two\n\nparts", "y"),
        ("3", '12"', "z"),
        ("4", "never closed", None),
        ("5", "b", "c"),
    ]


def test_two_unclosed_quotes_do_not_merge_records(spark):
    text = '1;"x\n2;y\n3;"z\n4;"real\nbreak"'
    expected = [("1", "x"), ("2", "y"), ("3", "z"), ("4", "real\nbreak")]
    assert [row[:2] for row in parse_export_text(spark, text, 2)] == expected


@pytest.mark.parametrize("split_bytes", ["3", "128m"])
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a;b\n1;"x\n2;y\n3;z\n', [("1", "x"), ("2", "y"), ("3", "z")]),
        ("a;b\r1;x\r2;y\r", [("1", "x"), ("2", "y")]),
        ("\n\n\n\n\na;b\n1;x\n", [("1", "x")]),
        ('a;b\r\n   \r\n"1";"x;""y"""\r\n', [("1", 'x;"y"')]),
        ("a;b\na;b\n", [("a", "b")]),
    ],
)
def test_parsed_rows_are_independent_of_split_size(
    spark, tmp_path, text, expected, split_bytes
):
    (tmp_path / "export.csv").write_bytes(text.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_same_rows(
            collect_rows(read_delimited(spark, str(tmp_path)).select("a", "b")),
            expected,
        )


def test_unions_files_by_header_name(spark, tmp_path):
    (tmp_path / "1.csv").write_text("price;freight\n10;1\n")
    (tmp_path / "2.csv").write_text("Freight;note;PRICE\n2;x;200\n")
    df = read_delimited(spark, str(tmp_path))
    assert df.columns == ["price", "freight", "note"]
    assert_same_rows(collect_rows(df), [("10", "1", None), ("200", "2", "x")])


def test_rejects_directory_with_mixed_cr_and_lf_line_endings(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b"a\r1\r")
    (tmp_path / "2.csv").write_bytes(b"a\n1\n")
    with pytest.raises(ValueError, match="CR alone"):
        read_delimited(spark, str(tmp_path))


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    (tmp_path / "export.csv").write_text('a;b\n1;"two\nlines"\n' + "2;plain\n" * 5000)
    with logged_events(spark, tmp_path) as events:
        assert (
            len(collect_rows(read_delimited(spark, str(tmp_path / "export.csv"))))
            == 5001
        )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert (
        sum(m["Shuffle Write Metrics"]["Shuffle Records Written"] for m in task_metrics)
        < 50
    )


def test_type_inference_is_lossless(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "small;large;amount;day;time.of;mixed;blank\n"
        "1;1; 4 ;2024-01-02;2024-01-02;1;\n"
        "-2;3000000000;5;;2024-03-31 02:30;n/a;\n"
    )
    typed_df = with_inferred_types(read_delimited(spark, str(tmp_path)))
    expected_types = [
        "int",
        "bigint",
        "double",
        "date",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in typed_df.dtypes] == expected_types
    assert collect_rows(typed_df) == [
        (1, 1, 4.0, date(2024, 1, 2), datetime(2024, 1, 2), "1", None),
        (-2, 3_000_000_000, 5.0, None, datetime(2024, 3, 31, 2, 30), "n/a", None),
    ]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("single_file", [False, True])
def test_report_overwrites_output_with_sorted_fixed_point_values(
    spark, tmp_path, single_file
):
    (tmp_path / "part-stale.csv").write_text("amount\n1\n")
    amounts = [(Decimal("12345678.90") + offset,) for offset in range(50)]
    report_df = create_small_df(spark, amounts[::-1], "amount decimal(20,2)").orderBy(
        "amount"
    )
    published_df = publish_report(
        report_df, "amounts", str(tmp_path), single_file=single_file
    )
    assert read_csv_output(tmp_path) == [
        {"amount": str(amount)} for (amount,) in amounts
    ]
    assert collect_rows(published_df) == [(float(amount),) for (amount,) in amounts]
    assert (len(list(tmp_path.glob("*.csv"))) == 1) == single_file
