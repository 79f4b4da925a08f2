"""Reports that apply each operator to a whole corpus folder, with a row for every input.

A corpus folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet``
(page_id, url, html) and ``labels.parquet`` (doc_id, quality, toxic) for some of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
)

from tillbook.llm.corpus import read_table
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.near_dedup import find_near_duplicates
from tillbook.llm.packing import tokenize_and_chunk, pack_pieces
from tillbook.llm.pii import find_personal_data, fit_span_model
from tillbook.llm.pii_examples import generate_pii_examples
from tillbook.llm.quality_classifier import classify_quality
from tillbook.llm.quality_rules import fit_likelihood_ratio, evaluate_quality
from tillbook.llm.sentence_pieces import encode_pieces
from tillbook.llm.url_examples import generate_url_examples
from tillbook.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tillbook.llm.warc import archived_pages, read_warc, write_warc
from tillbook.llm.words import tokenizer_file
from tillbook.workspace import output_folder

PACKING_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CRAWL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one in its connected component of near-duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, storing duplicate content once, and read them back."""
    warc_dir = output_folder(spark, output_dir, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return archived_pages(read_warc(spark, warc_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those flagged ``certain``."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    certain_spans = F.filter("spans", lambda span: span["certain"])
    model = fit_span_model(generate_pii_examples(spark))
    return find_personal_data(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on repetition and on similarity to those labelled high quality."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, fit_likelihood_ratio(docs, trusted_ids(spark, data_dir))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, segmenting hosts with the crawl's vocabulary."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(regexp_replace("html", "<[^<>]*+>", " "))
    return classify_urls(
        pages, fit_url_model(generate_url_examples(spark), texts), CRAWL_RULES
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions (``base_labels``), plus those detected in it."""

    def format_labels(labels: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(labels)))

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "licenses")).alias("labels"),
        "score",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, checked against SentencePiece and by a round trip."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, tokenizer_file(PIECE_MODEL), verify=True)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, using ``source`` as host and ``lang`` as path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, host="source", path="lang")


REPORTS = (
    near_duplicates,
    archive_round_trip,
    personal_data,
    quality_verdicts,
    exact_duplicates,
    url_verdicts,
    packed_pieces,
    license_labels,
    sentence_piece_ids,
    quality_posteriors,
)


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the chunks of ``docs`` with their packed positions and a CRC32 in place of ``ids``."""
    chunks = tokenize_and_chunk(docs, tokenizer_file(PACKING_VOCABULARY))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
