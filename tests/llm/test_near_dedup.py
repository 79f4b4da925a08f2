"""Tests for SetSketch properties and for near deduplication against a brute-force reference."""

import itertools
import random
import re

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_rows, sample_dir
from tillbook.llm.corpus import read_table
from tillbook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillbook.llm.prefix_filter import candidates_between_groups
from tillbook.llm.setsketch import SetSketch
from tillbook.operators.frames import create_small_df

SKETCH = SetSketch(280)


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def is_near_duplicate(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))


def brute_force_near_duplicates(rows):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if labels[a] != labels[b] and is_near_duplicate(shingles[a], shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("sizes", [(0, 1), (1, 1), (3, 40), (5000, 200)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    a = random_hashes(1, sizes[0])
    b = random_hashes(2, sizes[1])
    assert (
        SKETCH.merge(SKETCH.of(a), SKETCH.of(b)) == SKETCH.of(np.concatenate([b, a]))
    ).all()


@pytest.mark.parametrize(
    ("shared", "only_a", "only_b"), [(6, 1, 1), (300, 0, 100), (200, 500, 300)]
)
def test_jaccard_estimate_is_unbiased_and_prunes_only_dissimilar_pairs(
    shared, only_a, only_b
):
    unions = [random_hashes(seed, shared + only_a + only_b) for seed in range(100)]
    a = np.stack([SKETCH.of(union[: shared + only_a]) for union in unions])
    b = np.stack([SKETCH.of(union[only_a:]) for union in unions])
    likelihood = SKETCH.likelihood(
        a, b, np.full(100, shared + only_a), np.full(100, shared + only_b)
    )
    jaccard = shared / len(unions[0])
    assert likelihood.estimate().mean() == pytest.approx(jaccard, abs=0.01)
    assert likelihood.estimate().std() < 0.035
    assert ((likelihood.evidence_below(0.75) > 20) == (jaccard < 0.75)).all()


@pytest.mark.usefixtures("spread_out")
def test_connected_components_match_brute_force(spark):
    chain_words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 100)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("a b c", "A  b\nC", "a b c d", "É b c", "é b c"),
        # One pair exactly at the Jaccard threshold and one just below it.
        *(generate_text(3, num_shingles + 4) for num_shingles in (75, 100)),
        *(generate_text(4, num_shingles + 4) for num_shingles in (74, 99)),
        # A transitive chain of near duplicates whose endpoints share no shingles.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            apply_random_edits(generate_text(5, 200), 1 + seed % 9, seed)
            for seed in range(80)
        ),
        # Near-duplicate pairs in hot buckets caused by boilerplate, dissimilar to any bucket center.
        *(
            f"{boilerplate} {generate_text(10 + n // 2, 12)} {generate_text(100 + n, 17)}"
            for n in range(60)
        ),
    ]
    random.Random(0).shuffle(texts)
    sample_df = read_table(spark, sample_dir("sf0.001"), "documents").select(
        "doc_id", "text"
    )
    rows = [*collect_rows(sample_df), *enumerate(texts, start=-len(texts))]
    assert_same_rows(
        collect_rows(find_near_duplicates(documents(spark, rows))),
        brute_force_near_duplicates(rows),
    )


def test_prefix_filter_has_no_false_negatives_and_skips_boilerplate(spark):
    rng = random.Random(0)
    sets = {n: set(rng.sample(range(14), rng.randint(1, 12))) for n in range(120)}
    sets |= {
        n: {*range(-80, 0), *range(100 * n, 100 * n + 20)} for n in range(200, 300)
    }
    rows = [(n, n // 3, sorted(elements)) for n, elements in sets.items()]
    df = create_small_df(spark, rows, "id long, group long, elements array<long>")
    candidates = {
        tuple(sorted(pair)) for pair in collect_rows(candidates_between_groups(df, 75))
    }
    pairs = [
        (a, b) for a, b in itertools.combinations(range(120), 2) if a // 3 != b // 3
    ]
    assert (
        {(a, b) for a, b in pairs if is_near_duplicate(sets[a], sets[b])}
        <= candidates
        <= set(pairs)
    )


def test_duplicate_ids_get_same_result_and_null_ids_are_kept(spark):
    text = generate_text(1, 100)
    edited_text = apply_random_edits(generate_text(1, 100), 1, 1)
    expected = [(1, text), (1, text), (None, text), (3, None), (4, None)]
    actual_df = drop_near_duplicates(
        documents(spark, [*expected, (2, edited_text), (2, edited_text), (2, "other")])
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(documents(spark, expected)))


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
