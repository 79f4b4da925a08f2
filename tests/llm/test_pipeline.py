"""End-to-end and per-stage tests for the corpus pipeline. All texts and addresses are synthetic."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import assert_same_rows, collect_rows
from tillbook.llm.queries import PACKING_VOCABULARY
from tillbook.llm.words import tokenizer_file

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (7, EDGE_CASE_TEXTS[7]),
    (None, generate_text(1, 60)),
]
EXPECTED_RETAINED_IDS = {
    "quality_rules": [7, 7, None],
    "exact_dedup": [0, 2, 3, 4, 5, 6, 7, None],
    "near_dedup": [*range(8), 7, None],
    "pii_redaction": [*range(8), 7, None],
    "best_fit_packing": [*range(8), 7, None],
}


@pytest.fixture
def corpus(spark, tmp_path):
    labels = table(spark, [(n, 1) for n in range(20)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return tmp_path


def test_pipeline_applies_every_stage(spark, corpus):
    clean_texts = {n: generate_text(n, 120) for n in range(20)}
    dirty_texts = {
        20: "too short",
        21: " | ".join(generate_text(21, 300).split()),
        22: clean_texts[1].replace(" ", "  "),
        23: clean_texts[2] + " and more",
        24: generate_text(24, 120) + " jo@example.org",
    }
    documents(spark, (clean_texts | dirty_texts).items()).write.parquet(
        str(corpus / "documents.parquet")
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_VOCABULARY))
    expected = [
        (doc_id, zlib.crc32(np.array([*tokenizer.encode(text).ids, 0], "<u4")))
        for doc_id, text in (
            clean_texts | {24: generate_text(24, 120) + " [EMAIL]"}
        ).items()
    ]
    assert_same_rows(
        collect_rows(run(spark, str(corpus)).select("doc_id", "ids_crc32")), expected
    )


@pytest.mark.parametrize(("name", "step"), STAGES, ids=EXPECTED_RETAINED_IDS)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, corpus, name, step):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    docs = table(spark, rows, "doc_id long, text string, n_chars long")
    actual_df = step(spark, docs, str(corpus))
    if name == STAGES[-1][0]:
        actual_df = actual_df.filter("piece = 0")
    else:
        assert actual_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(actual_df.select("doc_id")),
        [(n,) for n in EXPECTED_RETAINED_IDS[name]],
    )
    assert collect_rows(step(spark, docs.filter("false"), str(corpus))) == []
