"""PII detection: pattern recognizers find candidate spans, and gradient-boosted trees classify them.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are ``certain``.
Other candidates are scored on format and context, and kept if they meet their kind's calibrated
threshold. The trees are compiled to SQL, so the corpus is read once, in the JVM, with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from tillbook.llm.columns import let, null_to_empty, running
from tillbook.llm.corpus import bounded_sample
from tillbook.llm.learners import Tree, fit_boosted_trees, fit_logistic
from tillbook.llm.pii_candidates import KINDS, candidate_spans
from tillbook.workspace import cached

_HOLDOUT_MODULUS = 3
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree PII span classifier with a margin threshold for each of ``KINDS``."""

    trees: tuple[Tree, ...]
    thresholds: tuple[float, ...]

    def accepts(self, span: str) -> str:
        """Return a SQL predicate that tests whether the candidate named ``span`` is PII."""
        margin = " + ".join(tree.sql(f"{span}.features") for tree in self.trees)
        thresholds = ", ".join(f"{threshold!r}D" for threshold in self.thresholds)
        return f"{span}.certain OR {margin} >= array({thresholds})[{span}.kind]"


def fit_span_model(
    examples: DataFrame,
    *,
    false_negative_cost: float = 2.0,
    max_candidates: int = 50_000,
) -> SpanModel:
    """Fit a model on rows of ``text`` and labelled ``spans`` (``kind``, ``start`` and ``end``).

    Samples at most ``max_candidates`` candidates and trains the trees on those from two thirds of
    the texts. The holdout set calibrates each kind's scores to probabilities. Thresholds minimise
    expected cost, where a false negative costs ``false_negative_cost`` times a false positive.
    """
    span = col("span")
    matches_label = exists(
        "spans",
        lambda label: (label["kind"] == _kind_of(span))
        & (label["start"] == span["start"])
        & (label["end"] == span["end"]),
    )
    candidates = (
        examples.select(
            "text",
            "spans",
            explode(candidate_spans(null_to_empty("text"))).alias("span"),
        )
        .filter(~span["certain"])
        .select(
            coalesce(matches_label, lit(False)).alias("is_true"),
            (pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0).alias("held_out"),
            "span.kind",
            "span.features",
            xxhash64("text", "span.start").alias("draw"),
        )
    )
    with cached(candidates):
        sample = bounded_sample(candidates, max_candidates).drop("draw").collect()
    if not sample:
        raise ValueError("The examples hold no uncertain span to learn from")

    labels, is_holdout, kinds, features = map(np.array, zip(*sorted(sample)))
    trees = fit_boosted_trees(
        features[~is_holdout], labels[~is_holdout], rounds=20, depth=5, rate=0.5
    )
    margins = sum(tree.predict(features) for tree in trees)
    holdout_masks = (is_holdout & (kinds == kind) for kind in range(len(KINDS)))
    thresholds = (
        _calibrate_threshold(margins[mask], labels[mask], false_negative_cost)
        for mask in holdout_masks
    )
    return SpanModel(tuple(trees), tuple(thresholds))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``certain``).

    Spans are ordered by start, then by kind. ``certain`` spans are always kept; others are dropped
    if contained in a kept span. Texts are scanned in full, and null or empty texts have no spans.
    Rows are processed independently, including duplicates and rows with a null id. Other columns
    are ignored, and empty input returns an empty result.
    """
    return _with_spans(
        docs.select("doc_id", null_to_empty("text").alias("text")), model
    ).drop("text")


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into the first one's placeholder. All rows, columns and nulls are kept.
    """
    nested_df = docs.select(
        struct("*").alias("row"), null_to_empty("text").alias("text")
    )
    spans_df = _with_spans(nested_df, model)
    redacted_text = when(size("spans") > 0, _redact_spans(col("text"), col("spans")))
    redacted_row = col("row").withField("text", coalesce(redacted_text, "row.text"))
    return spans_df.select(inline(array(redacted_row)))


def _calibrate_threshold(
    margins: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Fit a threshold by Platt scaling. If either class is missing, treat margins as log odds."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    intercept, slope = fit_logistic(margins, targets, ridge=0.01)
    if not n_positive or not n_negative or slope <= 0:
        intercept, slope = 0.0, 1.0
    return float((-math.log(false_negative_cost) - intercept) / slope)


def _kind_of(span: Column) -> Column:
    return lit(list(KINDS))[span["kind"]]


def _with_spans(df: DataFrame, model: SpanModel) -> DataFrame:
    accepted_spans = expr(f"filter(spans, span -> {model.accepts('span')})")
    output_spans = transform(
        sort_array(_drop_redundant_spans(accepted_spans)),
        lambda span: struct(
            _kind_of(span).alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "certain")),
        ),
    )
    return df.withColumn("spans", candidate_spans(col("text"))).withColumn(
        "spans", output_spans
    )


def _drop_redundant_spans(spans: Column) -> Column:
    """Drop uncertain spans that are fully covered by a longer, earlier or ``certain`` span."""
    keyed_spans = transform(
        spans,
        lambda span: struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            span.dropFields("features").alias("span"),
        ),
    )

    def drop_covered(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
            ),
        )

    return let(sort_array(keyed_spans)["span"], drop_covered)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return array_prepend(running(spans["end"], lambda acc, end: greatest(acc, end)), 0)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 can be sliced by code point without a scan. Its decoder strips one leading BOM.
            part = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            preceding_text = slice_text(max_ends[i], span["start"])
            return when(
                span["start"] >= max_ends[i], concat(preceding_text, placeholder)
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, redact_segment), tail)

    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(utf32, max_ends),
        ),
    )
