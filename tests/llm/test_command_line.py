"""Tests that run every report through the CLI on the smallest sample dataset."""

import pytest

from tests.llm.support import assert_equals_sql
from tests.support import collect_rows, sample_dir
from tillbook.llm import exact_dedup, licenses, quality_rules, url_filter, warc
from tillbook.llm.__main__ import main
from tillbook.llm.corpus import read_table
from tillbook.llm.queries import REPORTS

REFERENCE_QUERIES = {
    "archive_round_trip": warc.ARCHIVED_PAGES_SQL,
    "exact_duplicates": exact_dedup.EXACT_DUPLICATES_SQL,
    "license_labels": licenses.LICENSE_MENTIONS_SQL,
    "quality_verdicts": quality_rules.TEXT_COUNTS_SQL,
    "url_verdicts": url_filter.URL_RULES_SQL,
}


@pytest.mark.parametrize("name", [report.__name__ for report in REPORTS])
def test_report_covers_all_source_keys_and_matches_reference_sql(spark, tmp_path, name):
    data_dir = sample_dir("sf0.001")
    output_dir = str(tmp_path / name)
    main([name, data_dir, output_dir])
    report_df = spark.read.parquet(output_dir)
    key = report_df.columns[0]
    table_name = "pages" if key == "page_id" else "documents"
    source_df = read_table(spark, data_dir, table_name)
    assert set(collect_rows(report_df.select(key))) == set(
        collect_rows(source_df.select(key))
    )
    if name in REFERENCE_QUERIES:
        assert_equals_sql(report_df, REFERENCE_QUERIES[name], **{table_name: source_df})
