"""Toxicity scoring with weak supervision.

1. Seed lexicons and patterns are extended with lexicons mined from any available labels, which
   adapts the voters (labeling functions) to other languages.
2. All voters are applied to every document, and a label model is fit on the vote pattern counts.
3. A linear classifier is trained on the label model's posterior labels. It uses only the text, and
   learns words that correlate with the votes even if no voter matches them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    explode,
    expr,
    sqrt,
    struct,
)

from innledger.llm.batches import (
    Columns,
    chunk_slices,
    to_list_array,
    map_chunks,
    counts_to_offsets,
)
from innledger.llm.documents import KEY_TYPE, bounded_sample, keyed_texts, valid_text
from innledger.llm.label_model import LabelModel
from innledger.llm.linear import LinearClassifier
from innledger.llm.order_minhash import OrderMinHash
from innledger.llm.voters import (
    DEFAULT_VOTERS,
    STEM_LENGTHS,
    TokenizedChunk,
    Lexicon,
    Voter,
)
from innledger.operators.joins import lookup
from innledger.sources.scratch import Scratch

MAX_VOTERS = 18
"""Limits the vote pattern counts collected to the driver to 3 * 2 ** 18 rows."""

_CONFIDENCE_Z_SCORE = 2.5
_MIN_LIFT = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    voters: tuple[Voter, ...]
    label_model: LabelModel
    cues: tuple[str, ...]
    classifier: LinearClassifier

    def score(self, docs_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the document-level toxicity probability of each ``text``, without a shuffle.

        Null text is scored as an empty string. All rows and columns are preserved, except that an
        existing ``output_col`` is overwritten.
        """
        return self.classifier.score(docs_df, _build_features(self.cues), output_col)

    def drop_toxic(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored_df = self.score(docs_df.select(struct("*").alias("doc"), "text"))
        return scored_df.where(col("score") < threshold).select("doc.*")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_examples: int = 15_000,
    max_cues: int = 5_000,
) -> ToxicityModel:
    """Train on ``docs_df``, with ``labels_df`` (``doc_id``, ``toxic`` 0 or 1) for any subset.

    The label model uses vote counts from all documents. Mined lexicons (at most ``max_cues`` cues)
    and the classifier are fit on a sample with near-duplicates removed: up to ``max_examples``
    documents with gold labels and as many with posterior labels. Five voters are appended to
    ``voters``, and the total must not exceed ``MAX_VOTERS``.

    Labels with a null value or id are ignored, and conflicts resolve to 1. With no labels,
    ``voters`` alone supervise the classifier; with no documents, every score is 0.
    """
    gold_df = (
        labels_df.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    texts_df = keyed_texts(docs_df)
    with Scratch(docs_df.sparkSession, "toxicity") as scratch:
        sample_df = scratch.save(
            _sample_examples(texts_df, gold_df, max_examples, scratch)
        )
        labeled_df = sample_df.where("label IS NOT NULL").withColumnRenamed(
            "label", "target"
        )
        voters = _with_mined_lexicons(voters, _mine_cues(labeled_df, max_cues, scratch))
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"there are {len(voters)} voters, and at most {MAX_VOTERS} may be"
            )
        label_model = _fit_label_model(
            _join_labels(scratch.save(_compute_votes(texts_df, voters)), gold_df),
            voters,
        )

        targets_df = scratch.save(
            _with_posterior_labels(sample_df, voters, label_model)
        )
        cues = tuple(
            sorted({*_mine_cues(targets_df, max_cues, scratch), *_toxic_cues(voters)})
        )
        train_df = targets_df.select(_build_features(cues).alias("features"), "target")
        return ToxicityModel(
            voters, label_model, cues, LinearClassifier.fit(train_df, penalty=0.3)
        )


def _join_labels(df: DataFrame, gold_df: DataFrame) -> DataFrame:
    joined_df = lookup(
        df.withColumn("doc_id", col("key.doc_id")), gold_df, "doc_id", "key"
    )
    return joined_df.withColumn("label", col("label").cast("double")).drop("doc_id")


def _sample_examples(
    texts_df: DataFrame, gold_df: DataFrame, max_examples: int, scratch: Scratch
) -> DataFrame:
    """Sample ``text`` and ``label`` rows, removing near-duplicates.

    Many copies of one toxic text would otherwise make all its words look toxic.
    """
    keys_df = scratch.save(
        _join_labels(scratch.save(texts_df.select("key").distinct()), gold_df)
    )
    labeled_df, unlabeled_df = (
        bounded_sample(keys_df.where(f"label IS {n} NULL"), max_examples)
        for n in ("NOT", "")
    )
    sample_df = scratch.save(
        texts_df.join(broadcast(labeled_df.union(unlabeled_df)), "key").dropDuplicates(
            ["key"]
        )
    )
    minhash = OrderMinHash(length=2, n_sketches=16)

    def compute_sketches(chunk: pa.RecordBatch) -> Columns:
        sketches = minhash.sketches(minhash.kmers(chunk["text"]))
        sizes = np.full(len(chunk), minhash.n_sketches)
        return {"key": chunk["key"], "sketches": to_list_array(sketches.ravel(), sizes)}

    deduped_keys_df = (
        map_chunks(
            sample_df, compute_sketches, f"key {KEY_TYPE}, sketches array<bigint>"
        )
        .select("key", explode("sketches").alias("sketch"))
        .groupBy("sketch")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
        .where(col("count") == minhash.n_sketches)
    )
    return sample_df.join(broadcast(deduped_keys_df), "key").select("text", "label")


def _mine_cues(examples_df: DataFrame, max_cues: int, scratch: Scratch) -> list[str]:
    """Return words and stems whose toxic rate is, with high confidence, far above the base rate."""

    def count_words(chunk: pa.RecordBatch) -> Columns:
        tokenized = TokenizedChunk(chunk["text"])
        pairs = np.sort(
            tokenized.codes.astype(np.int64) * len(chunk) + tokenized.owners
        )
        word_idx, text_idx = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(chunk)
        )
        n_toxic = np.bincount(word_idx, chunk["target"].to_numpy()[text_idx])
        return {
            "word": tokenized.distinct,
            "uses": np.bincount(word_idx),
            "toxic": n_toxic,
        }

    aggs = F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    chunk_counts_df = map_chunks(
        examples_df, count_words, "word string, uses double, toxic double"
    )
    word_counts_df = scratch.save(chunk_counts_df.groupBy("word").agg(*aggs))
    base_rate = word_counts_df.selectExpr("nvl(sum(toxic) / sum(uses), 0)").first()[0]

    stem_exprs = [
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in STEM_LENGTHS
    ]
    n_uses = col("uses")
    n_toxic = col("toxic")
    z = _CONFIDENCE_Z_SCORE
    # Lower bound of the Wilson score interval for the cue's toxic rate.
    margin = z * sqrt(n_toxic * (n_uses - n_toxic) / n_uses + z * z / 4)
    lower_bound = (n_toxic + z * z / 2 - margin) / (n_uses + z * z)
    cues_df = (
        word_counts_df.withColumn(
            "cue", expr(f"explode(array(word, {', '.join(stem_exprs)}))")
        )
        .where("cue IS NOT NULL")
        .groupBy("cue")
        .agg(*aggs)
        .where(lower_bound > base_rate + _MIN_LIFT * (1 - base_rate))
    )
    return [
        row.cue
        for row in cues_df.orderBy(lower_bound.desc(), "cue").limit(max_cues).collect()
    ]


def _with_mined_lexicons(
    voters: Sequence[Voter], mined_cues: Sequence[str]
) -> tuple[Voter, ...]:
    all_cues = (*_toxic_cues(voters), *mined_cues)
    return (
        *voters,
        Lexicon(
            "mined words", tuple(cue for cue in mined_cues if not cue.endswith("*"))
        ),
        Lexicon("mined stems", tuple(cue for cue in mined_cues if cue.endswith("*"))),
        Lexicon("two cues", all_cues, least=2),
        Lexicon("three cues", all_cues, least=3),
        Lexicon("dense cues", all_cues, share=0.005),
    )


def _toxic_cues(voters: Sequence[Voter]) -> list[str]:
    lexicons = (
        voter for voter in voters if isinstance(voter, Lexicon) and voter.for_toxic
    )
    return [cue for lexicon in lexicons for cue in lexicon.cues]


def _build_vote_matrix(texts: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    tokenized = TokenizedChunk(texts)
    return np.column_stack([voter.votes(tokenized) for voter in voters]).astype(np.int8)


def _compute_votes(texts_df: DataFrame, voters: Sequence[Voter]) -> DataFrame:
    """Return ``key`` and a ``votes`` bitmask with one bit per voter."""

    def encode_votes(chunk: pa.RecordBatch) -> Columns:
        bits = 1 << np.arange(len(voters))
        return {
            "key": chunk["key"],
            "votes": _build_vote_matrix(chunk["text"], voters) @ bits,
        }

    return map_chunks(texts_df, encode_votes, f"key {KEY_TYPE}, votes int")


def _fit_label_model(votes_df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    counts_table = votes_df.groupBy("votes", "label").count().toArrow()
    counts_table = counts_table.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in counts_table.columns)
    vote_matrix = (patterns[:, None] >> np.arange(len(voters)) & 1).astype(np.int8)
    signs = np.array([1 if voter.for_toxic else -1 for voter in voters])
    return LabelModel.fit(vote_matrix, counts, labels, signs)


def _with_posterior_labels(
    sample_df: DataFrame, voters: Sequence[Voter], label_model: LabelModel
) -> DataFrame:
    def fill_missing_labels(chunk: pa.RecordBatch) -> Columns:
        posterior = label_model.posterior(_build_vote_matrix(chunk["text"], voters))
        label = chunk["label"].to_numpy(zero_copy_only=False)
        return {
            "text": chunk["text"],
            "target": np.where(np.isnan(label), posterior, label),
        }

    return map_chunks(sample_df, fill_missing_labels, "text string, target double")


def _build_features(cues: Sequence[str]) -> Column:
    """Build features from a text's matched cues and thresholded counts of matched and all words."""

    def iter_features(texts: pa.Array) -> Iterator[list[str]]:
        tokenized = TokenizedChunk(texts)
        text_idx, cue_idx = tokenized.cues(cues)
        offsets = counts_to_offsets(
            np.bincount(text_idx, minlength=len(texts))
        ).tolist()
        for n_words, start, end in zip(
            tokenized.n_words.tolist(), offsets, offsets[1:]
        ):
            matched_idx = sorted(set(cue_idx[start:end].ravel().tolist()) - {-1})
            yield [
                *(cues[i] for i in matched_idx),
                *(f"{n} cues" for n in (1, 2, 3, 4, 6, 8, 12, 16) if end - start >= n),
                *(
                    f"{2**exponent} words"
                    for exponent in range(6, n_words.bit_length())
                ),
            ]

    @arrow_udf("array<string>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = [
            row for span in chunk_slices(texts) for row in iter_features(texts[span])
        ]
        return pa.array(rows, pa.list_(pa.string()))

    return extract_features(valid_text())
