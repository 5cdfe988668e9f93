import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innledger.llm import near_duplicates, order_minhash
from innledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_clusters
from innledger.llm.order_minhash import (
    OrderMinHash,
    label_occurrences,
    within_edit_distance,
)
from innledger.llm.words import mix64
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def edit_distance(a, b):
    offsets = row = np.arange(len(b) + 1)
    for i, symbol in enumerate(a, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b != symbol)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [f"x{rng.randrange(3)}"] * rng.randrange(
            2
        )
    return words


def brute_force_clusters(rows):
    kmers = {
        i: np.array([hash(tuple(w[p : p + 5])) for p in range(len(w) - 4)])
        for i, w in rows
    }
    clusters = {doc_id: doc_id for doc_id in kmers}
    for (i, a), (j, b) in combinations(kmers.items(), 2):
        if clusters[i] != clusters[j] and 5 * edit_distance(a, b) <= max(
            len(a), len(b)
        ):
            min_id, max_id = sorted((clusters[i], clusters[j]))
            clusters = {
                doc_id: min_id if c == max_id else c for doc_id, c in clusters.items()
            }
    return sorted(clusters.items())


@given(*[st.lists(st.integers(1, 3), min_size=1, max_size=25)] * 2)
@settings(deadline=None, max_examples=300)
def test_banded_edit_distance_matches_full_dp(a, b):
    a = mix64(np.array(a, np.uint64))
    b = mix64(np.array(b, np.uint64))
    distance = int(edit_distance(a, b))
    assert order_minhash.edit_distance(a, b) == distance
    assert within_edit_distance(a, b, distance)
    assert not within_edit_distance(a, b, distance - 1)


def test_edit_distance_band_widens_for_long_texts():
    original = generate_words(0, 4000)
    reordered = original[:1000] + original[1600:] + original[1000:1600]
    a, b = OrderMinHash().kmers(pa.array([" ".join(original), " ".join(reordered)]))
    distance = int(edit_distance(a, b))
    assert order_minhash.edit_distance(a, b) == distance
    assert within_edit_distance(a, b, distance)
    assert not within_edit_distance(a, b, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    hasher = OrderMinHash(n_sketches=200)
    kmers = mix64(np.arange(1, 300, dtype=np.uint64))
    base, copy, reverse, repeated = hasher.sketches(
        [kmers, kmers, kmers[::-1], kmers.repeat(2)]
    )
    assert (base == copy).all()
    assert not (base == reverse).any()
    assert 0.03 < (base == repeated).mean() < 0.25
    assert len(set(label_occurrences(kmers.repeat(3)))) == 3 * len(kmers)


def test_dense_clusters_edit_chains_and_boilerplate_match_brute_force(
    spark, as_if_large
):
    rng = random.Random(5)
    base_text = generate_words(1, 70)
    boilerplate = generate_words(2, 40)
    texts = [
        apply_random_edits(base_text, rng.randrange(1, 6), rng) for _ in range(150)
    ]
    texts += [
        boilerplate + generate_words(10 + i, rng.randrange(3, 25)) for i in range(40)
    ]
    texts.append(generate_words(3, 60))
    for _ in range(12):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = near_duplicate_clusters(
        documents(spark, [(i, " ".join(words)) for i, words in rows])
    )
    assert collect_sorted_rows(result) == brute_force_clusters(rows)


def test_clusters_of_reordered_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_measured = near_duplicates._CandidateLinker._measured

    def measure_and_count(*args):
        pairs = original_measured(*args)
        pair_counts.append(pairs.count())
        return pairs

    def rotate(shift, suffix):
        return [*words[shift:], *words[:shift], suffix]

    monkeypatch.setattr(
        near_duplicates._CandidateLinker, "_measured", measure_and_count
    )
    words = generate_words(1, 104)
    texts = [
        rotate(shift, f"{shift}/{copy}") for shift in (0, 25, 66) for copy in range(70)
    ]
    # A single edge between two outliers connects the first two clusters.
    texts += [rotate(8, "first"), rotate(17, "second")]
    rows = list(enumerate(texts))
    result = near_duplicate_clusters(
        documents(spark, [(i, " ".join(text)) for i, text in rows])
    )
    expected = brute_force_clusters(rows)
    assert collect_sorted_rows(result) == expected
    assert {cluster_id for _, cluster_id in expected} == {0, 140}
    assert sum(pair_counts) < 10 * len(rows)


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long = generate_words(1, 200_000)
    words = generate_words(2, 100)
    unique = [
        (1, None),
        (3, "Two words"),
        (5, "two others"),
        (5, "same id"),
        (None, "no id"),
    ]
    unique += [
        (6, " ".join(long)),
        (8, " ".join(words)),
        (9, " ".join(words[50:] + words[:50])),
    ]
    duplicates = [(2, " "), (3, "Two words"), (4, "two\nWORDS"), (None, "two words")]
    duplicates.append((7, " ".join(["new", *long[:-9]])))
    docs = with_conflicting_columns(
        documents(spark, unique + duplicates), "keeper", "unwanted", "copy"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(unique)


def test_empty_input_has_no_clusters_and_invalid_threshold_raises(spark):
    assert near_duplicate_clusters(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_clusters(documents(spark, []), threshold=0)
