import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from innledger.llm import queries
from innledger.llm.search import build_index, search
from innledger.llm.wand import BM25, Segment, Shard
from tests.llm.corpus import documents, sort_rows, table, with_conflicting_columns
from tests.support import collect_sorted_rows


def brute_force_search(docs, query_rows, k):
    def count_terms(text):
        return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))

    bags = [(doc_id, count_terms(text)) for doc_id, text in docs if doc_id is not None]
    doc_freq = Counter(term for _, bag in bags for term in bag)
    idf = {
        term: math.log(1 + (len(bags) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    avg_length = sum(bag.total() for _, bag in bags) / len(bags)
    norms = [1.2 * (0.25 + 0.75 * bag.total() / avg_length) for _, bag in bags]
    results = []
    for query_id, text in set(query_rows):
        query_terms = count_terms(text).keys()
        scored = [
            (
                -math.fsum(
                    idf[t] * bag[t] * 2.2 / (bag[t] + norm) for t in matched_terms
                ),
                doc_id,
            )
            for (doc_id, bag), norm in zip(bags, norms)
            if (matched_terms := query_terms & bag.keys())
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        results += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k]
    return [(*row[:3], pytest.approx(row[3], rel=1e-6)) for row in sort_rows(results)]


def make_queries_df(spark, rows):
    return table(spark, "query_id bigint, text string", rows)


def test_top_k_is_exact_across_shards_and_blocks_for_edge_cases(
    spark, as_if_large, tmp_path
):
    rng = random.Random(3)

    def make_text(n_words):
        return " ".join(f"W{int(rng.paretovariate(0.5))}," for _ in range(n_words))

    docs = [(i, make_text(rng.randrange(80))) for i in range(500)]
    docs += [(-i, "a tie of copies") for i in range(1, 30)] + [(600, "twice é")] * 2
    docs += [
        (601, None),
        (602, ""),
        (None, "tie"),
        (603, make_text(200_000) + " needle"),
    ]
    query_rows = [(i, make_text(1 + i)) for i in range(30)] + [
        (None, "needle É"),
        (40, None),
    ]
    query_rows += [(41, "absent")] + [(42, "tie w1 tie")] * 2
    query_rows += [(i, "a tie of copies") for i in range(50, 80)]
    docs_df = with_conflicting_columns(documents(spark, docs), "task").repartition(20)
    index = build_index(docs_df, str(tmp_path))
    hits = search(
        index,
        make_queries_df(spark, query_rows),
        5,
        shard_postings=500,
        block_terms=150,
    )
    assert collect_sorted_rows(hits) == brute_force_search(docs, query_rows, 5)


def test_wand_skips_scoring_most_documents():
    rng = np.random.default_rng(0)
    counts = rng.poisson(3 / np.arange(1, 300)[:, None], (299, 4000))
    terms, docs = counts.nonzero()
    lengths = counts.sum(axis=0)
    doc_freq = np.bincount(terms)
    segment = Segment(
        np.arange(4000), lengths, np.arange(299), doc_freq, docs, counts[terms, docs]
    )
    bm25 = BM25(4000, lengths.mean(), 1.2, 0.75)
    query = np.array([0, 1, 2, 9, 40, 150, 280])
    shard = Shard([segment], np.arange(299), bm25.idf(doc_freq), bm25)
    _, scores = shard.top(query, 10, 0.0)
    impacts = bm25.impacts(bm25.idf(doc_freq)[query, None], counts[query], lengths)
    assert sorted(scores)[-10:] == sorted(impacts.sum(axis=0, dtype=float))[-10:]
    assert shard.pivots_scored < 200


def test_long_queries_skip_unrelated_blocks_and_score_few_extra_candidates():
    rng = np.random.default_rng(1)
    counts = np.zeros((1200, 3000), np.int64)
    for language in range(3):
        rates = 12 / np.arange(1, 401)[:, None]
        counts[language::3, language::3] = rng.poisson(rates, (400, 1000))
    counts[0] += 1
    terms, docs = counts.nonzero()
    lengths = counts.sum(axis=0)
    doc_freq = np.bincount(terms)
    segment = Segment(
        np.arange(3000), lengths, np.arange(1200), doc_freq, docs, counts[terms, docs]
    )
    bm25 = BM25(3000, lengths.mean(), 1.2, 0.75)
    shard = Shard([segment], np.arange(1200), bm25.idf(doc_freq), bm25)
    query_batch = [counts[:, doc].nonzero()[0] for doc in range(30)]
    impacts = bm25.impacts(bm25.idf(doc_freq)[:, None], counts, lengths)
    expected = [
        sorted(impacts[query].sum(axis=0, dtype=float))[-10:] for query in query_batch
    ]
    results = shard.tops(query_batch, 10, [scores[0] for scores in expected])
    assert [sorted(scores)[-10:] for _, scores in results] == expected
    assert shard.pivots_scored < 12 * len(query_batch)
    assert shard.blocks_skipped >= 2 * len(query_batch)


def test_empty_corpus_vocabulary_or_query_set_returns_no_rows(spark, tmp_path):
    one_row = [(1, "word")]
    for case, (docs, query_rows) in enumerate(
        [([], one_row), ([(1, "")], one_row), (one_row, [])]
    ):
        index = build_index(documents(spark, docs), f"{tmp_path}/{case}")
        assert search(index, make_queries_df(spark, query_rows)).collect() == []


def test_search_on_sample_data_matches_brute_force(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    docs = [(doc["doc_id"], doc["text"]) for doc in records]
    expected = brute_force_search(docs, [doc for doc in docs if doc[0] % 20 == 0], 10)
    assert collect_sorted_rows(queries.similar_documents(spark, sample_dir)) == expected
