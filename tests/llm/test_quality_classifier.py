"""Tests for the quality classifier: held-out accuracy and shrinkage on synthetic sites."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import collect_rows, sample_dir
from tillbook.llm.corpus import read_table
from tillbook.llm.quality_classifier import classify_quality

DOCS_SCHEMA = "doc_id long, text string, host string, path string"
LABELS_SCHEMA = "doc_id long, quality int"


def classify_sites(spark, label_counts):
    """Return the prediction for one unlabeled document per ``(host, path)`` site.

    ``label_counts`` gives each site's number of good and bad documents. All texts are identical.
    """
    docs, labels = [], []
    for site, (num_good, num_bad) in label_counts.items():
        docs.append((None, "the same text", *site))
        for quality in [1] * num_good + [0] * num_bad:
            labels.append((len(docs), quality))
            docs.append((len(docs), "the same text", *site))
    predictions_df = classify_quality(
        table(spark, docs, DOCS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
    )
    return {
        (row.host, row.path): row
        for row in predictions_df.filter("doc_id IS NULL").collect()
    }


def test_held_out_accuracy(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.01"), t) for t in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 2 = 0")
    test_labels = labels.filter("doc_id % 2 = 1")
    predictions_df = classify_quality(
        docs, train_labels, host="source", path="lang", max_labelled=180
    )
    is_correct = collect_rows(
        predictions_df.join(test_labels, "doc_id").selectExpr("kept = (quality = 1)")
    )
    assert is_correct.count((True,)) >= 0.97 * len(is_correct)


@pytest.mark.usefixtures("spread_out")
def test_site_posteriors_separate_identical_texts_and_shrink_to_prior_when_sparse(
    spark,
):
    predictions = classify_sites(
        spark,
        {
            ("good", "/a"): (95, 5),
            ("good", "/new"): (0, 0),
            ("good", "/spam"): (1, 29),
            ("fine", "/"): (90, 10),
            ("bad", "/"): (2, 58),
            ("sparse", "/"): (0, 1),
            ("unseen", "/"): (0, 0),
        },
    )
    assert [site for site, row in predictions.items() if row.probability < 0.2] in (
        [("good", "/spam"), ("bad", "/")],
        [("bad", "/"), ("good", "/spam")],
    )
    posteriors = [
        predictions[host, "/"].host_posterior
        for host in ("bad", "sparse", "unseen", "fine")
    ]
    assert posteriors == sorted(posteriors) and posteriors[1] > 0.3
    assert posteriors[2] == pytest.approx(188 / 291, abs=0.01)
    new_path_row = predictions["good", "/new"]
    assert new_path_row.path_posterior == pytest.approx(new_path_row.host_posterior)


def test_sites_within_sampling_noise_shrink_to_global_rate(spark):
    predictions = classify_sites(
        spark, {(f"site{n}", "/"): (7 + n % 3, 3 - n % 3) for n in range(9)}
    )
    assert [row.path_posterior for row in predictions.values()] == pytest.approx(
        [0.8] * 9, abs=0.01
    )


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (3, 0), (4, None), (None, 1), (7, 1), (0, 1)]]
)
def test_handles_edge_case_rows(spark, labels):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[3], (None, "no id", "host", None)]
    predictions = classify_quality(
        table(spark, rows, DOCS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.probability <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.probability == 0} == {0, 1, 2}
    assert len({row for row in predictions if row.doc_id == 3}) == 1


def test_empty_table(spark):
    assert (
        classify_quality(
            table(spark, [], DOCS_SCHEMA), table(spark, [], LABELS_SCHEMA)
        ).count()
        == 0
    )
