"""Tests for duplicate IDs and duplicate rows in operators that join results back to their input."""

from pyspark.sql.functions import count_distinct

from innledger.llm import substrings
from innledger.llm.decontamination import find_contamination
from innledger.llm.documents import keyed_texts
from tests.llm.corpus import documents, generate_words, table
from tests.support import collect_sorted_rows


def test_distinct_texts_with_null_ids_get_unique_keys(spark):
    docs = spark.range(400_000).selectExpr(
        "bigint(NULL) AS doc_id", "'text ' || id AS text"
    )
    assert keyed_texts(docs).agg(count_distinct("key")).first()[0] == 400_000


def test_super_kmers_of_duplicate_rows_are_shuffled_once(spark, monkeypatch):
    shuffled_counts = []
    original_sort = substrings._sorted_in_buckets

    def sort_spy(packed, window):
        shuffled_counts.append(
            dict(collect_sorted_rows(packed.groupBy("key.doc_id").count()))
        )
        return original_sort(packed, window)

    monkeypatch.setattr(substrings, "_sorted_in_buckets", sort_spy)
    text = " ".join(generate_words(1, 80))
    result = substrings.remove_repeated_passages(
        documents(spark, [(1, text)] + [(2, text)] * 40)
    )
    assert (
        collect_sorted_rows(result, "doc_id", "n_removed") == [(1, 0)] + [(2, 80)] * 40
    )
    assert shuffled_counts[0][2] == shuffled_counts[0][1]


def test_duplicate_rows_get_same_contamination_result(spark):
    words = generate_words(1, 30)
    benchmark = table(spark, "item_id int, text string", [(7, " ".join(words[5:20]))])
    result = find_contamination(
        documents(spark, [(1, " ".join(words))] * 40), benchmark
    )
    assert (
        collect_sorted_rows(result, "doc_id", "n_hit", "item_ids")
        == [(1, 15, [7])] * 40
    )
