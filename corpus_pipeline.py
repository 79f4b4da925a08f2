"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. Every stage except the last preserves its input columns. The
first stage drops null and empty texts and the second drops duplicate rows, but every stage accepts
them, as well as null ids, very long texts and empty tables. See each stage's operator for how it
handles these cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm.corpus import read_table
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.pii import fit_span_model, redact_personal_data
from tillbook.llm.pii_examples import generate_pii_examples
from tillbook.llm.quality_rules import drop_low_quality, fit_likelihood_ratio
from tillbook.llm.queries import packing_layout, trusted_ids
from tillbook.workspace import stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to the trusted documents."""
    return drop_low_quality(
        docs, fit_likelihood_ratio(docs, trusted_ids(spark, sf_dir))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus all rows with no words or a null id."""
    return drop_near_duplicates(docs)


def redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = redact_personal_data(
        docs, fit_span_model(generate_pii_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, then assign each chunk a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pii_redaction", redaction),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
