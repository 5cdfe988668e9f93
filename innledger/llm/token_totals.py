"""Incrementally maintained token totals by source, language and tokenizer version.

Each change is a signed delta row: an insert adds a document and its tokens, a delete subtracts
them, and an update does both. Deltas are additive, so the cost of a batch depends on its own size
rather than the corpus size, and batches can be applied in any order.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping, lit

from innledger.llm.bpe import Vocabulary, count_tokens
from innledger.sources.files import Folder
from innledger.sources.tables import create_empty_df

GROUP_COLUMNS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)


def token_counts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, group columns and ``n_tokens`` (0 for null or empty text) per row."""
    tokenizer = lit(vocabulary.version).alias("tokenizer")
    return count_tokens(docs_df, vocabulary).select(
        "doc_id", "source", "lang", tokenizer, "n_tokens"
    )


def inserted(counts_df: DataFrame) -> DataFrame:
    """Return insert deltas for rows with the :func:`token_counts` schema.

    Each row counts as one document, including duplicates. A null count is treated as 0, a null
    source, language or tokenizer forms its own group, and extra columns are ignored.
    """
    return _to_deltas(counts_df, 1)


def deletion_deltas(counts_df: DataFrame) -> DataFrame:
    """Return delete deltas. Rows must have the same groups and counts as when inserted."""
    return _to_deltas(counts_df, -1)


def update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas that update documents' token counts or move them to other groups."""
    return deletion_deltas(before_df).unionByName(inserted(after_df))


def _to_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    return counts_df.selectExpr(
        *(f"string({name}) AS {name}" for name in GROUP_COLUMNS),
        f"{sign}L AS n_docs",
        f"{sign} * bigint(nvl(n_tokens, 0)) AS n_tokens",
    )


@dataclass(frozen=True)
class _Commit:
    totals: str | None = None
    """Directory of the totals snapshot with all listed batches applied."""
    batches: list[str] = field(default_factory=list)


class TokenTotals:
    """Directory-backed totals. Each batch writes a new snapshot, published by one commit file.

    The commit file also lists the batches in the snapshot, so a batch is applied if and only if it
    is listed, no matter where a job fails. Published files are never modified or deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._commits = Folder(spark, f"{path}/_commits")

    def commit(self, batch_id: str | int, deltas_df: DataFrame) -> bool:
        """Apply a batch of deltas idempotently. Return False if its id was already committed.

        If a concurrent writer commits first, the batch is retried on top of that writer's snapshot.
        """
        while str(batch_id) not in (base := self._latest()).batches:
            new_commit = _Commit(
                f"totals-{uuid4().hex}", [*base.batches, str(batch_id)]
            )
            totals_df = _sum_counts(
                self._read(base).unionByName(deltas_df).groupBy(*GROUP_COLUMNS)
            )
            nonzero_df = totals_df.where("n_docs != 0 OR n_tokens != 0")
            nonzero_df.write.parquet(f"{self._path}/{new_commit.totals}")
            filename = f"{len(new_commit.batches):08d}.json"
            try:
                self._commits.create_text(filename, json.dumps(asdict(new_commit)))
                return True
            except FileExistsError:
                if not self._commits.has(filename):
                    raise
        return False

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return self._latest().batches

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group.

        An out-of-order delete shows as a negative total until the matching insert arrives.
        """
        return self._read(self._latest())

    def subtotals(self) -> DataFrame:
        """Return per-tokenizer totals by source and language, by each alone, and overall.

        ``all_sources`` and ``all_langs`` distinguish subtotal rows from groups with a null key.
        """
        groupings = (grouping(name).cast("boolean") for name in GROUP_COLUMNS[:2])
        flags = [
            flag.alias(name)
            for flag, name in zip(groupings, ("all_sources", "all_langs"))
        ]
        grouping_sets = [
            GROUP_COLUMNS,
            GROUP_COLUMNS[::2],
            GROUP_COLUMNS[1:],
            GROUP_COLUMNS[2:],
        ]
        return _sum_counts(
            self.totals().groupingSets(grouping_sets, *GROUP_COLUMNS), *flags
        )

    def _latest(self) -> _Commit:
        names = [name for name in self._commits.names() if name.endswith(".json")]
        return (
            _Commit(**json.loads(self._commits.read_text(names[-1])))
            if names
            else _Commit()
        )

    def _read(self, commit: _Commit) -> DataFrame:
        if commit.totals is None:
            return create_empty_df(self._spark, _TOTALS_SCHEMA)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._path}/{commit.totals}"
        )


def _sum_counts(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    return grouped.agg(
        *extra_aggs,
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
