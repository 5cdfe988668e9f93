import random

import pytest

from innledger.llm import queries
from innledger.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    documents,
    matches_sql,
    sort_rows,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def brute_force_contamination(doc_id, words, items, window_size):
    hit_positions, matched_item_ids = set(), set()
    for item_id, item_words in items:
        n = min(window_size, len(item_words))
        ngrams = [
            item_words[start : start + n] for start in range(len(item_words) - n + 1)
        ]
        for start in range(len(words) - n + 1):
            if words[start : start + n] in ngrams:
                hit_positions.update(range(start, start + n))
                matched_item_ids.add(item_id)
    return doc_id, len(words), len(hit_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("gram", [1, 6])
def test_finds_all_shared_ngrams(spark, as_if_large, gram):
    rng = random.Random(2)
    docs = [(i, generate_words(i, rng.randrange(50), distinct=2)) for i in range(60)]
    items = [
        (i, generate_words(100 + i, size, distinct=2))
        for i, size in enumerate([5, 7, 9, 10, 11, 40])
    ]
    text_rows = [[(i, " ".join(words)) for i, words in rows] for rows in (docs, items)]
    result = find_contamination(
        documents(spark, text_rows[0]), benchmark(spark, text_rows[1]), 10, gram
    )
    expected = [brute_force_contamination(*doc, items, 10) for doc in docs]
    assert (
        collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (1, "Two, WORDS!"),
        (1, "Two, WORDS!"),
        (2, None),
        (3, "?!"),
        (None, "éclair"),
    ]
    cases = [
        (1, "say two-words twice: TWO words", 6, 4, [1]),
        (1, "same id, other text", 4, 0, []),
        (2, "Éclair", 1, 0, []),
        (3, "éclair", 1, 1, []),
        (3, "éclair", 1, 1, []),
        (4, None, 0, 0, []),
        (5, "", 0, 0, []),
        (6, "filler " * 300_000 + "two words", 300_002, 2, [1]),
        (None, "two words", 2, 2, [1]),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "n_hit"
    )
    benchmark_df = with_conflicting_columns(benchmark(spark, items))
    actual = collect_sorted_rows(
        find_contamination(docs, benchmark_df), "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert actual == sort_rows([(doc_id, *rest) for doc_id, _, *rest in cases])
    clean_docs = decontaminate(docs, benchmark_df)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        case[:2] for case in cases if not case[3]
    ]


def test_empty_tables(spark):
    rows = [(1, "a few words")]
    assert (
        collect_sorted_rows(decontaminate(documents(spark, rows), benchmark(spark, [])))
        == rows
    )
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )


def test_sample_matches_reference_sql(spark, sample_dir, sql):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert matches_sql(result, sql["benchmark_contamination"], sample_dir)
