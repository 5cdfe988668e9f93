import random
import re

import pytest

from innledger.llm import queries
from innledger.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    matches_sql,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_substring_dedup(rows, window):
    first_doc_ids, result = {}, []
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for pos in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[pos : pos + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(pos, pos + window))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        result.append((doc_id, remaining_words, len(removed_positions)))
    return sort_rows(result)


@pytest.mark.parametrize(("gram", "bucket_size"), [(3, 1000), (1, 2)])
def test_matches_brute_force_regardless_of_bucketing(
    spark, as_if_large, gram, bucket_size
):
    rng = random.Random(1)
    passage = generate_words(0, 20)
    rows = [
        (i, " ".join(generate_words(i, rng.randrange(60), distinct=3)))
        for i in range(40)
    ]
    rows += [
        (-i, "\n".join(generate_words(i, i % 7) + passage + generate_words(-i, 3)))
        for i in range(1, 40)
    ]
    rows += [(100 + i, "same " * (5 + 9 * i)) for i in range(5)]
    result = remove_repeated_passages(documents(spark, rows), 6, gram, bucket_size)
    actual = collect_sorted_rows(result, "doc_id", "text", "n_removed")
    assert [
        (doc_id, split_words(text), n) for doc_id, text, n in actual
    ] == brute_force_substring_dedup(rows, 6)


def test_handles_edge_cases_and_whitespace(spark):
    cases = [
        (1, " a b c a b c ", " a b c a b c "),
        (1, "a b c also first", "a b c also first"),
        (2, "x\n\ny a\tb  c\nz ", "x\n\ny z "),
        (3, "é a b c\n", "é\n"),
        (3, "é a b c\n", "é\n"),
        (4, "a b c", ""),
        (5, "A b c a b", "A b c a b"),
        (6, None, None),
        (7, "", ""),
        (None, "a b c", "a b c"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "n_removed", "cut"
    )
    result = remove_repeated_passages(docs, window=3)
    assert result.columns == [*docs.columns, "removed_spans"]
    expected = [
        (doc_id, expected_text, "mine", "mine") for doc_id, _, expected_text in cases
    ]
    assert collect_sorted_rows(result, "doc_id", "text", "spans", "cut") == sort_rows(
        expected
    )


def test_repeated_suffix_of_long_text_is_removed_at_50_words_but_not_49(spark):
    original = generate_words(1, 250_000)
    rows = [
        (1, original),
        (2, ["x", *original[-50:], "y"]),
        (3, ["z", *original[-49:], "z"]),
    ]
    result = remove_repeated_passages(
        documents(spark, [(i, " ".join(w)) for i, w in rows])
    )
    expected_spans = [(1, []), (2, [{"start": 1, "end": 51}]), (3, [])]
    assert collect_sorted_rows(result, "doc_id", "removed_spans") == expected_spans


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_dedup_on_sample_data_matches_reference_sql(
    spark, sample_dir, sql, as_if_large
):
    result = queries.substring_dedup(spark, sample_dir)
    assert "Union" in get_query_plan(
        result
    ), "untouched documents should bypass the join"
    assert "Python" not in get_query_plan(result)
    assert matches_sql(result, sql["substring_dedup"], sample_dir)
