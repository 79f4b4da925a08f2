"""Tests for export file ingestion, using Python's CSV reader as the reference."""

from datetime import datetime

import pytest
from pyspark.sql.functions import substring_index

from tests.plain_python import (
    read_export_files,
    multi_line_records,
    one_line_records,
    parse_record,
    parse_value,
)
from tests.support import (
    assert_same_rows,
    records,
    collect_rows,
    sample_dir,
    read_csv_output,
    write_tables,
)
from tillbook.plans import extracts, intake, products, reviews, shops, untyped
from tillbook.session import session_settings
from tillbook.tables import CORE_TABLES, ITEMS, PRODUCTS, REVIEWS, Kind


@pytest.mark.parametrize(
    ("job", "table", "split"),
    [
        (intake.delivered_items, ITEMS, one_line_records),
        (intake.delivered_reviews, REVIEWS, multi_line_records),
    ],
)
def test_typed_records_match_reference_parser(spark, data_dir, job, table, split):
    expected = [
        (file_name, *parse_record(record, table))
        for file_name, lines in read_export_files(data_dir, table.dataset).items()
        for record in split(lines)
    ]
    result_df = job(spark, data_dir)
    assert result_df.columns == ["file_name", *table.columns]
    assert_same_rows(collect_rows(result_df), expected)


def infer_narrowest_type(values):
    def all_parse_as(*kinds):
        return all(
            any(parse_value(v, kind) is not None for kind in kinds) for v in values
        )

    all_trimmed = all(value == value.strip() for value in values)
    type_matches = {
        "integer": all_trimmed and all_parse_as(Kind.INTEGER),
        "long": all_trimmed and all_parse_as(Kind.LONG),
        "double": all_parse_as(Kind.NUMBER),
        "date": all_parse_as(Kind.DATE),
        "timestamp": all_parse_as(Kind.TIME, Kind.DATE),
    }
    return next(
        (name for name, matches in type_matches.items() if matches and values), "string"
    )


def test_inferred_types_match_reference(spark, data_dir):
    expected = []
    for file_name, lines in read_export_files(data_dir).items():
        rows = multi_line_records(lines)
        for index, name in enumerate(lines[1].split(";") if 1 in lines else []):
            values = [row[index] for row in rows if len(row) > index and row[index]]
            clean_name = name.replace("\ufeff", "").strip()
            expected.append(
                (
                    file_name,
                    index + 1,
                    clean_name,
                    len(values),
                    infer_narrowest_type(values),
                )
            )
    assert_same_rows(
        collect_rows(intake.delivered_column_types(spark, data_dir)), expected
    )


def write_product_exports(data_dir, **files):
    lines = [
        (name, "Products", line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    return write_tables(
        data_dir, export_lines=records("file_name dataset line_no line_text", *lines)
    )


def test_single_incompatible_value_widens_inferred_type(spark, tmp_path):
    # Synthetic file with one column per edge case.
    text = (
        '\ufeff"a;b";long;huge;padded;days;mixed;;none\n'
        "2147483647;2147483648;9223372036854775808; 1;2024-02-29;2024-02-29;1.5;\n"
        '-1;1;1;1;2023-02-29;2024-02-29 01:02;"";;surplus'
    )
    types_df = intake.delivered_column_types(
        spark, write_product_exports(tmp_path, f=text)
    )
    assert collect_rows(types_df.orderBy("position").drop("file_name", "position")) == [
        ("a;b", 2, "integer"),
        ("long", 2, "long"),
        ("huge", 2, "double"),
        ("padded", 2, "double"),
        ("days", 2, "string"),
        ("mixed", 2, "timestamp"),
        ("", 1, "double"),
        ("none", 0, "string"),
    ]


def test_stored_row_counts_match_load_report(spark, data_dir, tmp_path):
    report = intake.load_deliveries(spark, data_dir, str(tmp_path)).collect()
    for table in CORE_TABLES:
        stored_df = spark.read.parquet(table.parquet_path(str(tmp_path)))
        assert [name.lower() for name in stored_df.columns] == [
            "file_name",
            *table.columns,
        ]
        reported_counts = {
            row.file_name: row.rows for row in report if row.dataset == table.dataset
        }
        assert (
            dict(collect_rows(stored_df.groupBy("file_name").count()))
            == reported_counts
        )


def test_reports_can_read_loaded_tables(spark, tmp_path):
    data_dir = write_product_exports(
        tmp_path / "in", f="Product_ID;Product_Category_Name\np1;Toys\np2"
    )
    intake.load_deliveries(spark, data_dir, str(tmp_path / "out"))
    categories_df = extracts.product_categories(spark, str(tmp_path / "out"))
    assert_same_rows(collect_rows(categories_df), [("p1", "Toys"), ("p2", "Unknown")])


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    data_dir = write_product_exports(
        tmp_path / "in",
        usual="\ufeffProduct_ID ; Product_Category_Name\np1;Toys",
        swapped="Product_Category_Name;Product_ID\nBooks;p2",
    )
    intake.load_deliveries(spark, data_dir, str(tmp_path / "out"))
    stored_df = spark.read.parquet(PRODUCTS.parquet_path(str(tmp_path / "out")))
    assert stored_df.columns[:3] == ["file_name", "Product_ID", "Product_Category_Name"]
    expected = [("usual", "p1", "Toys"), ("swapped", "p2", "Books")]
    assert_same_rows(collect_rows(stored_df.select(stored_df.columns[:3])), expected)


@pytest.mark.parametrize("job", [intake.load_deliveries, intake.delivered_reviews])
def test_raw_files_with_multiple_splits_match_export_lines_table(spark, tmp_path, job):
    data_dir = sample_dir("sf0.001")
    for file_name, lines in read_export_files(data_dir).items():
        (tmp_path / file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file_name).write_bytes("\n".join(lines.values()).encode())
    (tmp_path / "Budget.csv").write_text("not;an\nexport;file\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = job(spark, str(tmp_path))
        actual = collect_rows(
            actual.withColumn("file_name", substring_index("file_name", "/", -2))
        )
    assert_same_rows(actual, collect_rows(job(spark, data_dir)))


def test_extra_columns_are_stored_and_missing_columns_are_null(spark, tmp_path):
    data_dir = write_product_exports(
        tmp_path / "in",
        wide=";".join(["Shop", *PRODUCTS.columns, "shop"]) + "\nx;p1;Toys;1;2;3;4;y",
        narrow="Product_ID;Product_Weight_Gr\np2;500",
    )
    intake.load_deliveries(spark, data_dir, str(tmp_path / "out"))
    stored_df = spark.read.parquet(PRODUCTS.parquet_path(str(tmp_path / "out")))
    assert stored_df.columns[-2:] == ["Shop", "shop_8"]
    wide_row = ("wide", "p1", "Toys", "1", "2", "3", "4", "x", "y")
    assert_same_rows(
        collect_rows(stored_df), [wide_row, ("narrow", "p2", None, "500", *[None] * 5)]
    )


def test_files_are_stored_with_inferred_types(spark, data_dir):
    value_types = ["long", "double", "date", "timestamp", "string"]
    parsers = [
        int,
        float,
        lambda text: parse_value(text, Kind.DATE),
        datetime.fromisoformat,
        str,
    ]
    expected = []
    for file_name, lines in read_export_files(data_dir).items():
        rows = multi_line_records(lines)
        for index in range(len(lines[1].split(";")) if 1 in lines else 0):
            raw_values = ["".join(row[index : index + 1]) for row in rows]
            inferred_type = infer_narrowest_type([text for text in raw_values if text])
            type_index = value_types.index(inferred_type.replace("integer", "long"))
            for text in raw_values:
                values = (
                    parsers[i](text) if text and i == type_index else None
                    for i in range(5)
                )
                expected.append((file_name, index + 1, inferred_type, *values))
    stored_df = untyped.load_inferred_types(spark, data_dir).drop(
        "line_no", "column_name"
    )
    assert_same_rows(collect_rows(stored_df), expected)


def test_inferred_tables_overwrite_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    untyped.load_inferred_types(
        spark, write_product_exports(tmp_path / "1", f="a\n1", g="b\nx"), output_dir
    )
    second_input_dir = write_product_exports(
        tmp_path / "2", h='Line No.;n\n"x\ny";7\n;8'
    )
    cells_df = untyped.load_inferred_types(spark, second_input_dir, output_dir)
    assert sorted(collect_rows(cells_df.select("line_no", "position"))) == [
        (2, 1),
        (2, 2),
        (4, 1),
        (4, 2),
    ]
    stored_df = spark.read.parquet(f"{output_dir}/table-1")
    assert stored_df.dtypes[2:] == [("Line No.", "string"), ("n", "int")]
    assert spark.read.parquet(f"{output_dir}/table-2").isEmpty()


def test_shops_are_summarized_separately_despite_missing_files_and_columns(
    spark, tmp_path
):
    exports = {
        "a/Order_Items": "Price;Order_ID;Product_ID;Freight_Value\n"
        "1;o1;p1;0.5\n2;o2;p1;0\n9;o1;p2;0",
        "a/Order_Reviews": '\ufeff order_id ;Note;Review_Score\no1;"two\nlines";5\no2;;2\no2;;six',
        "a/Products": "Product_Category_Name;Product_ID\nToys;p1",
        "a/b/Order_Reviews": "Order_ID;Review_Score\no1;1",
        "c/Orders": "Order_ID",
        "Order_Items": "Order_ID\no1",
    }
    lines = [
        (f"{name}.csv", name.split("/")[-1], line_no, line)
        for name, text in exports.items()
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    export_lines = records("file_name dataset line_no line_text", *lines)
    data_dir = write_tables(tmp_path / "in", export_lines=export_lines)
    expected = [
        ("a", 7, 2, 3.5, 1, "p1", "Toys", 2, 3.5, 3.5, 2),
        ("a/b", 1, 1, 1.0, 0, *[None] * 6),
        ("c", 0, 0, None, 0, *[None] * 6),
        (None, 1, 0, None, 0, None, "Unknown", 1, None, None, None),
    ]
    assert_same_rows(
        collect_rows(shops.run_summaries(spark, data_dir, str(tmp_path))), expected
    )
    row_counts = {
        name: len(read_csv_output(tmp_path / name))
        for name in ("dataset_schema", "top_product")
    }
    assert row_counts == {"dataset_schema": 4 * 38, "top_product": 2}


def test_shop_summary_matches_standalone_reports(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    folder, _, *metrics = collect_rows(
        shops.run_summaries(spark, data_dir).orderBy("folder")
    )[-1]
    for file_name, lines in read_export_files(data_dir).items():
        (tmp_path / file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file_name).write_bytes("\n".join(lines.values()).encode())
    jobs = (reviews.review_summary, products.top_product)
    shop_dir = str(tmp_path / folder)
    assert metrics == [value for job in jobs for value in job(spark, shop_dir).first()]
