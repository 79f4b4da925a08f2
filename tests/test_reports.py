"""Tests for the standard reports and type conversion jobs on small, hand-verifiable exports."""

import shutil

import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    sample_dir,
    read_csv_output,
    write_tables,
)
from tillbook import cli
from tillbook.plans import conform, overview, revenue, reviews, sellers
from tillbook.plans.reports import run_reports
from tillbook.sources.marketplace import Marketplace
from tillbook.streaming.reports import stream_revenue_by_category
from tillbook.tables import ALL_TABLES, CORE_TABLES, REVIEWS

# Synthetic exports with an orphan order, an unknown product, a missing freight value and a tie.
EXPORTS = {
    "Orders": [
        "o1;c1;delivered;2024-01-05 10:00",
        "o2;c2;canceled;2024-02-10 11:30",
        "o3;c3;delivered;2023-12-31 23:59",
        "o4;c1;delivered;2024-02-11 09:00",
        "o5;c9;created;",
    ],
    "Customer_List": [
        "c1;b1;;;;;Germany;DE;30;Female",
        "c2;b2;;;;;France;FR;n/a;Male",
        "c3;b3;;;;;Austria;AT",
        ";b4;;;;;Spain;ES",
        ";b4;;;;;Spain;ES",
    ],
    "Order_Items": [
        "o1;1;p1;s1;;10.00;2.00",
        "o1;2;p1;s1;;10.00;2.00",
        "o2;1;p2;s2;;20.00;4.00",
        "o3;1;p1;s3;;5.00;1.00",
        "o4;1;p3;s3;;15.00;3.00",
        "o4;2;p9;s4;;7.00;0.50",
        "o4;3;p2;s4;;9.00;",
    ],
    "Products": ["p1;Toys", "p2;#N/A", "p3;", "p4;Books"],
    "Order_Reviews": [
        'r1;o1;5;;"Fine; ""really""\nfine"',
        "r2;o1; 4 ",
        "r3;o2;0",
        "r4;o2;6",
        "r5;o3;1",
        "r6;o4;n/a",
        "r7;o4;",
        "r8;o5;5",
    ],
}
EXPECTED = {
    "overview_counts": ["Total Orders,5", "Total Customers,4", "Total Sellers,4"],
    "orders_by_country": ["Germany,DE,2", "Austria,AT,1", "France,FR,1"],
    "orders_by_year_month": ["2023,12,1", "2024,2,2", "2024,1,1"],
    "review_score_distribution": ["1,1,1.0", "4,1,4.0", "5,2,5.0"],
    "revenue_by_category": ["Unknown,25.50,2,1", "#N/A,24.00,2,2", "Toys,24.00,2,1"],
    "product_scorecard": [
        "p1,Toys,3,30.00,3.8000,5",
        "p2,#N/A,2,24.00,,0",
        "p3,Unknown,1,18.00,,0",
        "p9,Unknown,1,7.50,,0",
    ],
    "seller_ranking": [
        "1,s3,24.00,2,2,12.00",
        "2,s1,24.00,1,2,12.00",
        "2,s2,24.00,1,1,24.00",
        "3,s4,7.50,1,2,7.50",
    ],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for table in CORE_TABLES:
        header = "\ufeff" + " ;".join(name.title() for name in table.columns)
        text = "\r\n".join([header, *EXPORTS[table.dataset]])
        (export_dir / f"{table.dataset}.csv").write_bytes(text.encode())
    return str(export_dir)


def read_output_lines(output_dir):
    return [",".join(record.values()) for record in read_csv_output(output_dir)]


def test_run_reports_overwrites_partial_output(spark, exports, tmp_path):
    (tmp_path / "seller_ranking" / "_temporary").mkdir(parents=True)
    (tmp_path / "seller_ranking" / "part-99999.csv").write_text("rank\n99\n")
    (tmp_path / "notes.txt").write_text("not a report")

    row_counts = dict(collect_rows(run_reports(spark, exports, str(tmp_path))))

    assert row_counts == {
        "dataset_profile": 5,
        **{name: len(v) for name, v in EXPECTED.items()},
    }
    assert {name: read_output_lines(tmp_path / name) for name in EXPECTED} == EXPECTED
    profile = [
        (r["dataset"], int(r["rows"]))
        for r in read_csv_output(tmp_path / "dataset_profile")
    ]
    assert profile == [(dataset, len(lines)) for dataset, lines in EXPORTS.items()]
    assert (tmp_path / "notes.txt").exists()


def test_run_reports_handles_empty_files(spark, tmp_path):
    for table in CORE_TABLES:
        header = "" if table is REVIEWS else ";".join(table.columns)
        (tmp_path / f"{table.dataset}.csv").write_text(header)
    row_counts = collect_rows(run_reports(spark, str(tmp_path), str(tmp_path / "out")))
    assert [count for _, count in row_counts] == [5, 3, 0, 0, 0, 0, 0, 0]


@pytest.mark.usefixtures("spread_out")
def test_cli_passes_options_to_run_reports(exports, tmp_path, capsys):
    cli.main(["run_reports", exports, str(tmp_path), "--year", "2023", "--single-file"])
    assert read_output_lines(tmp_path / "revenue_by_category") == ["Toys,6.00,1,1"]
    assert len(list(tmp_path.glob("*/*.csv"))) == 8
    assert "seller_ranking" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_writes_job_result_as_csv(tmp_path):
    data_dir = sample_dir("sf0.001")
    cli.main(
        ["best_selling_products", data_dir, "--count", "3", "--csv", str(tmp_path)]
    )
    assert len(read_csv_output(tmp_path)) == 3


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("option", ["--csv", "--output-dir"])
@pytest.mark.parametrize(
    "target", ["tables", "tables/../tables/", ".", "tables/products.parquet"]
)
def test_cli_refuses_to_overwrite_input(tmp_path, option, target):
    data_dir = write_tables(tmp_path / "tables")
    with pytest.raises(SystemExit):
        cli.main(["orders_by_country", data_dir, option, f"{tmp_path}/{target}"])
    assert len(list(tmp_path.glob("tables/*.parquet"))) == len(ALL_TABLES)


@pytest.mark.usefixtures("spark")
def test_cli_refuses_to_overwrite_streaming_state(messy_dir, tmp_path):
    state_dir = str(tmp_path / "state")
    parent_dir = str(tmp_path)
    with pytest.raises(SystemExit):
        cli.main(
            [
                "stream_overdue_orders",
                messy_dir,
                "--output-dir",
                state_dir,
                "--csv",
                parent_dir,
            ]
        )


def test_batch_and_streaming_jobs_read_delimited_exports(spark, exports):
    expected = [("Unknown", 25.5, 2, 1), ("#N/A", 24, 2, 2), ("Toys", 24, 2, 1)]
    assert collect_rows(revenue.revenue_by_category(spark, exports)) == expected
    assert collect_rows(stream_revenue_by_category(spark, exports)) == expected
    assert collect_rows(reviews.review_summary(spark, exports)) == [(4, 3.75, 4)]


def test_report_parameters(spark, exports):
    shop = Marketplace.from_delimited(spark, exports)
    counts_df = overview.compute_headline_counts(
        shop.orders, shop.customers, shop.items, count_null=False
    )
    assert collect_rows(counts_df)[1] == ("Total Customers", 3)
    assert collect_rows(
        reviews.summarize_scores(shop.reviews, lowest=0, highest=6)
    ) == [(6, 3.5, 2)]
    relabelled_df = revenue.sum_by_category(
        shop.orders_in(2024), shop.items, shop.products, "Toys"
    )
    assert collect_rows(relabelled_df) == [("Toys", 49.5, 4, 2), ("#N/A", 24, 2, 2)]


def test_dataset_schema_describes_typed_tables(spark):
    schema_rows = overview.dataset_schema(spark, sample_dir("sf0.001")).collect()
    assert [(row.dataset, row.position, row.column_name) for row in schema_rows] == [
        (table.dataset, position, name)
        for table in CORE_TABLES
        for position, name in enumerate(table.columns, start=1)
    ]
    types = [row.data_type for row in schema_rows]
    expected = {"timestamp": 8, "date": 2, "double": 6, "integer": 3, "string": 19}
    assert {data_type: types.count(data_type) for data_type in types} == expected
    assert all(row.nullable for row in schema_rows)


def test_job_results_match_on_raw_and_typed_tables(spark, messy_dir, tmp_path):
    conform.conform_dataset(spark, sample_dir("sf0.001"), str(tmp_path))
    conform.conform_dataset(spark, messy_dir, str(tmp_path))
    raw, typed = (
        Marketplace.from_parquet(spark, path) for path in (messy_dir, str(tmp_path))
    )
    for table in CORE_TABLES:
        assert_same_rows(collect_rows(typed.raw(table)), collect_rows(raw.typed(table)))
    for job in (
        revenue.revenue_by_category,
        sellers.seller_totals,
        reviews.valid_reviews,
    ):
        assert_same_rows(
            collect_rows(job(spark, str(tmp_path))), collect_rows(job(spark, messy_dir))
        )


def test_valid_and_rejected_reviews_account_for_all_input_rows(
    spark, messy_dir, tmp_path
):
    valid_df = reviews.valid_reviews(spark, messy_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path))
    reasons = dict(collect_rows(rejected_df.select("review_score", "reason")))
    assert reasons == {
        **dict.fromkeys([None, ""], "missing"),
        **dict.fromkeys(["4.5", "five", " "], "unreadable"),
        **dict.fromkeys(["0", "6"], "out_of_range"),
    }
    raw_rows = collect_rows(spark.read.parquet(REVIEWS.parquet_path(messy_dir)))
    assert_same_rows(
        collect_rows(rejected_df.drop("reason")),
        [row for row in raw_rows if row[2] in reasons],
    )
    assert valid_df.count() + rejected_df.count() == len(raw_rows)


def test_export_reviews_is_idempotent(spark, messy_dir, tmp_path):
    first_run_rows = collect_rows(
        conform.export_reviews(spark, messy_dir, str(tmp_path))
    )
    second_run_df = conform.export_reviews(
        spark, messy_dir, str(tmp_path), single_file=True
    )
    assert_same_rows(collect_rows(second_run_df), first_run_rows)
    assert len(read_csv_output(tmp_path)) == len(first_run_rows)


def test_run_reports_writes_summaries_when_unused_columns_are_missing(
    spark, exports, tmp_path
):
    input_dir = shutil.copytree(exports, tmp_path / "in")
    (input_dir / "Customer_List.csv").write_text(
        "Customer_Country;Customer_Country_Code;Customer_Trx_ID\nGermany;DE;c1\n"
    )
    row_counts = dict(
        collect_rows(run_reports(spark, str(input_dir), str(tmp_path), summaries=True))
    )
    assert (
        row_counts["orders_by_country"],
        row_counts["dataset_schema"],
        row_counts["top_product"],
    ) == (1, 38, 1)
    assert read_csv_output(tmp_path / "review_summary") == [
        {"valid_reviews": "4", "overall_avg_score": "3.7500", "invalid_reviews": "4"}
    ]
