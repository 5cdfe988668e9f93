from unittest.mock import patch

import pytest

from innledger.llm.token_totals import (
    TokenTotals,
    deletion_deltas,
    inserted,
    update_deltas,
    token_counts,
)
from innledger.sources.files import Folder
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_sorted_rows


def counts(spark, *rows):
    return table(
        spark, "source string, lang string, tokenizer string, n_tokens bigint", rows
    )


def test_commits_are_order_independent_and_idempotent(spark, tmp_path):
    a = ("web", "en", "v1", 10)
    b = ("web", "en", "v1", 5)
    c = ("web", "fr", "v1", 7)
    batches = {
        1: inserted(counts(spark, a, b, c, ("web", "en", "v2", 9))),
        2: update_deltas(counts(spark, a), counts(spark, ("web", None, "v1", 12))),
        3: deletion_deltas(counts(spark, c)),
    }
    totals = TokenTotals(spark, str(tmp_path))
    assert [i for i in (3, 1, 3, 2, 1) if totals.commit(i, batches[i])] == [3, 1, 2]
    assert collect_sorted_rows(TokenTotals(spark, str(tmp_path)).totals()) == [
        ("web", None, "v1", 1, 12),
        ("web", "en", "v1", 1, 5),
        ("web", "en", "v2", 1, 9),
    ]
    overall = totals.subtotals().where("all_sources AND all_langs")
    assert collect_sorted_rows(overall, "tokenizer", "n_docs", "n_tokens") == [
        ("v1", 2, 17),
        ("v2", 1, 9),
    ]


def test_commit_applies_exactly_once_after_failure_or_concurrent_write(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path))
    batch = inserted(counts(spark, ("s", "l", "v", 3)))
    with patch.object(Folder, "create_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        totals.commit("mine", batch)
    assert totals.totals().collect() == []

    def create_after_concurrent_commit(folder, name, content):
        patcher.stop()
        TokenTotals(spark, str(tmp_path)).commit("rival", batch)
        folder.create_text(name, content)

    patcher = patch.object(Folder, "create_text", create_after_concurrent_commit)
    patcher.start()
    assert totals.commit("mine", batch)
    assert totals.batches() == ["rival", "mine"]
    assert collect_sorted_rows(totals.totals()) == [("s", "l", "v", 2, 6)]


def test_handles_edge_case_documents_and_empty_batch(spark, tmp_path, vocabulary):
    rows = [
        (1, None, "s", None),
        (None, "", "s", None),
        *[(2, "one two", "s", None)] * 2,
    ]
    rows.append((3, " word" * 200_000, None, "en"))
    docs = table(spark, "doc_id bigint, text string, source string, lang string", rows)
    counts_df = token_counts(
        with_conflicting_columns(docs, "n_tokens", "tokenizer"), vocabulary
    )
    totals = TokenTotals(spark, str(tmp_path))
    assert totals.commit("empty", inserted(counts(spark)))
    assert not totals.commit("empty", inserted(counts_df))
    totals.commit(
        "docs",
        inserted(counts_df).union(inserted(counts(spark, ("t", None, None, None)))),
    )
    assert collect_sorted_rows(totals.totals()) == [
        (None, "en", vocabulary.version, 1, 200_000),
        ("s", None, vocabulary.version, 4, 4),
        ("t", None, None, 1, 0),
    ]
