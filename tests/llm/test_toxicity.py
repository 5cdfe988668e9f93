import random

import numpy as np
import pyarrow as pa
import pytest

from innledger.llm import queries
from innledger.llm.label_model import LabelModel
from innledger.llm.toxicity import train_toxicity
from innledger.llm.voters import TokenizedChunk, Lexicon
from tests.llm.corpus import documents, generate_words, table, with_conflicting_columns
from tests.support import collect_sorted_rows


def labels(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


def corpus(toxic_words):
    """Generate synthetic documents, appending three of ``toxic_words`` to every fifth one."""
    rng = random.Random(0)
    return [
        (
            i,
            " ".join(
                generate_words(i, 40, 300) + rng.sample(toxic_words, 3) * (i % 5 == 0)
            ),
        )
        for i in range(300)
    ]


def test_lexicons_match_words_and_stems_case_insensitively():
    chunk = TokenizedChunk(pa.array(["Élan, élans! FOOL", "foolish", "", "él"]))
    assert Lexicon("any", ("élan*", "fool")).votes(chunk).tolist() == [
        True,
        False,
        False,
        False,
    ]
    assert Lexicon("three", ("élan*", "éla*", "fool"), least=3).votes(chunk)[0]
    assert not Lexicon("four", ("élan*", "éla*", "fool"), least=4).votes(chunk)[0]
    assert not Lexicon("none", ()).votes(TokenizedChunk(pa.array([""]))).any()


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.6, 0.7, 0.5, 0.3], [0.02, 0.05, 0.1, 0.01, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 4] ^ (rng.random(len(y_true)) < 0.01)
    votes = np.column_stack([votes, correlated_votes]).astype(np.int8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), np.ones(6))

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies() == pytest.approx(
        [y_true[v == 1].mean() for v in votes.T], abs=0.02
    )
    assert model.correlations()[4, 5] > 0.9
    assert abs(model.correlations()[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05


def test_learns_unknown_language_from_few_labels_and_scores_edge_cases(spark):
    rows = corpus([f"grrk{suffix}" for suffix in "abcdefghij"])
    label_rows = [(i, int(i % 5 == 0)) for i in range(100)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    edge_cases = [
        (400, None),
        (401, ""),
        (None, "w1 w2"),
        (402, "w3 w4"),
        (402, "w3 w4"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + edge_cases), "target", "toxic"
    )
    model = train_toxicity(
        docs, with_conflicting_columns(labels(spark, label_rows)), max_examples=150
    )

    filtered = model.drop_toxic(docs)
    assert filtered.columns == docs.columns
    clean_ids = [i for i in range(300) if i % 5]
    assert [i for (i,) in collect_sorted_rows(filtered, "doc_id")] == [
        None,
        *clean_ids,
        400,
        401,
        402,
        402,
    ]
    long_text = " ".join(generate_words(1, 250_000, 300))
    unseen = documents(
        spark,
        [(1, None), (2, ""), (3, long_text), (4, long_text + " grrkx Grrky grrkz!")],
    )
    null, empty, non_toxic, toxic = (
        s for _, s in collect_sorted_rows(model.score(unseen), "doc_id", "score")
    )
    assert 0 <= null == empty < 0.5
    assert non_toxic < 0.5 < toxic <= 1


def test_weak_supervision_alone_learns_words_missing_from_lexicons(spark):
    docs = documents(spark, corpus(["idiot", "scum", "moron", "dolt"]))
    model = train_toxicity(docs, labels(spark, []))
    assert "dolt" in model.cues
    assert collect_sorted_rows(model.drop_toxic(docs), "doc_id") == [
        (i,) for i in range(300) if i % 5
    ]


def test_model_trained_on_empty_input_scores_zero(spark):
    model = train_toxicity(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.score(documents(spark, [(1, "text")])), "score"
    ) == [(0.0,)]


def test_recall_and_false_positive_rate_on_held_out_sample_data(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).where("held_out")
    labelled_scores = scores.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    toxic, predicted = np.array(
        collect_sorted_rows(labelled_scores, "toxic", "predicted")
    ).T
    assert predicted[toxic == 1].mean() >= 0.6
    assert predicted[toxic == 0].mean() <= 0.03
