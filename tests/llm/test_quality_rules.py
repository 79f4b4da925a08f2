"""Tests for count-based rules against reference SQL and the likelihood ratio on held-out labels."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, sample_dir
from tillbook.llm.corpus import read_table
from tillbook.llm.quality_rules import (
    TEXT_COUNTS_SQL,
    LikelihoodRatio,
    drop_low_quality,
    fit_likelihood_ratio,
    evaluate_quality,
)

NEUTRAL_MODEL = LikelihoodRatio((0,))


def test_counts_match_reference_sql(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c d a b c",
        "a b a b a",
        "A b c a b c",
        "w " * 30_000,
    ]
    noisy_texts = ["x\nx\n \n \nx\r\nx", "#*$%&|<> !", "a b c 1 a b c\x01 a b c"]
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, *noisy_texts])
    )
    assert_equals_sql(
        evaluate_quality(docs, NEUTRAL_MODEL), TEXT_COUNTS_SQL, documents=docs
    )


def test_thresholds_are_inclusive_and_rows_are_evaluated_independently(spark):
    def make_text(num_words, repeated=0):
        return " ".join(map(str, [*range(num_words - repeated), *range(repeated)]))

    valid_rows = [
        (1, make_text(50)),
        (1, make_text(50)),
        (None, make_text(100, repeated=25)),
    ]
    docs = documents(
        spark,
        [*valid_rows, (2, make_text(49)), (3, make_text(99, repeated=25)), (4, None)],
    )
    valid_ids_df = (
        evaluate_quality(docs, NEUTRAL_MODEL, min_score=0)
        .filter("kept")
        .select("doc_id")
    )
    assert_same_rows(collect_rows(valid_ids_df), [(1,), (1,), (None,)])
    filtered_df = drop_low_quality(docs, NEUTRAL_MODEL, min_score=0)
    assert_same_rows(
        collect_rows(filtered_df), collect_rows(documents(spark, valid_rows))
    )


def test_score_is_mean_over_ngrams(spark):
    docs = documents(spark, enumerate(["", "a", generate_text(1, 900)]))
    scores_df = evaluate_quality(docs, LikelihoodRatio((-500, -500))).orderBy("doc_id")
    assert collect_rows(scores_df.select("score", "kept")) == [
        (0, False),
        (-0.5, False),
        (-0.5, False),
    ]


def test_classifies_held_out_documents_despite_heavy_duplication(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.01"), t) for t in ("documents", "labels")
    )
    held_out_df = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    duplicated_text = (
        held_out_df.filter("quality = 1 AND n_chars BETWEEN 800 AND 1500").first().text
    )
    duplicates_df = documents(spark, [(-n, duplicated_text) for n in range(1, 500)])
    corpus_df = docs.select("doc_id", "text").union(
        duplicates_df.select("doc_id", "text")
    )
    model = fit_likelihood_ratio(
        corpus_df, labels.filter("quality = 1 AND doc_id % 2 = 0")
    )
    predictions_df = (
        evaluate_quality(held_out_df, model)
        .join(labels, "doc_id")
        .filter("NOT base_failed")
    )
    assert set(collect_rows(predictions_df.select("quality", "kept"))) == {
        (0, False),
        (1, True),
    }


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 60)), (2, None)]])
def test_only_count_rules_apply_without_trusted_documents(spark, rows):
    docs = documents(spark, rows)
    model = fit_likelihood_ratio(docs, documents(spark, [(None, "")]), buckets=8)
    assert model.log_ratios == (0,) * 8
    assert drop_low_quality(docs, model).count() == len(rows) // 2


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    num_words = 300_000
    hashes_df = spark.range(num_words - 2).selectExpr(
        "hash(string(id), string(id + 1), string(id + 2))"
    )
    assert hashes_df.distinct().count() < num_words - 2
    docs = documents(spark, [(1, " ".join(map(str, range(num_words))) + " 7 8 9")])
    actual_df = evaluate_quality(docs, NEUTRAL_MODEL)
    assert collect_rows(actual_df.select("n_repeat_words")) == [(6,)]
