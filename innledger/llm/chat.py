"""Format conversations as training windows that fit a token budget.

A turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Every ``<|`` in the text is escaped with a backslash between the two characters, so the text cannot
open or close a turn. Roles are percent-encoded. Both encodings are reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, groupby, islice
from operator import attrgetter, itemgetter
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from innledger.llm.batches import map_rows
from innledger.llm.bpe import Encoder, Vocabulary, worker_encoder
from innledger.llm.documents import valid_text
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_if_small

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_TURN_OVERHEAD_TOKENS = 3
"""The start and end markers, which are special tokens in training, plus the trailing newline."""

_ENCODE_BATCH_SIZE = 1000
_SORT_COLUMNS = ("turn", "role", "text")
_SYSTEM, _HISTORY, _OWN = range(3)
_WINDOW_SCHEMA = """conv_id bigint, section bigint, part int, text string, n_tokens bigint,
    n_repeated int, loss_spans array<struct<start: int, end: int>>, over_budget boolean"""
_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, n_windows bigint"""


def escape(text: str) -> str:
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the role and original text of each turn in a formatted window."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    budget: int = 1024,
    history: int = 2,
    section_turns: int = 256,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    New turns are added to a window while the cumulative token count fits ``budget``. Each window
    starts with the conversation's first turn if it is a system turn, followed by up to ``history``
    preceding turns, provided they leave room for a new one. Oversized turns are never truncated:
    their window is flagged ``over_budget``. A window also ends whenever ``turn`` reaches a multiple
    of ``section_turns``, so a very long conversation can be processed by many tasks in parallel.

    Windows are ordered by ``section`` and ``part``, and have ``text``, ``n_tokens``, ``n_repeated``
    (leading turns repeated from an earlier window) and ``loss_spans``: the zero-based, half-open
    code point ranges of the new assistant texts. Each is therefore a training target exactly once.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    if min(budget, section_turns) < 1 or history < 0:
        raise ValueError(
            "budget and section_turns must be positive, and history not negative"
        )
    get_encoder = worker_encoder(turns.sparkSession, vocabulary)

    def generate_windows(rows: Iterator[dict]) -> Iterator[dict]:
        for section_key, section in groupby(
            _measured(rows, get_encoder()), attrgetter("at")
        ):
            for part, (context, new_turns) in enumerate(
                _split_into_windows(section, budget, history)
            ):
                yield {
                    **section_key,
                    "part": part,
                    **_build_window(context, new_turns, budget),
                }

    turn_number = coalesce(col("turn").cast("bigint"), lit(2**62))
    keyed_turns = turns.select(
        "conv_id",
        turn_number.alias("turn"),
        *(valid_text(name).alias(name) for name in _SORT_COLUMNS[1:]),
    ).selectExpr(
        f"struct(bigint(conv_id) AS conv_id, turn div {section_turns} AS section) AS at",
        *_SORT_COLUMNS,
        f"{_OWN} AS origin",
    )
    sections = keyed_turns.unionByName(
        _get_context_turns(keyed_turns, history)
    ).repartition("at")
    return map_rows(
        sections.sortWithinPartitions("at", "origin", *_SORT_COLUMNS),
        generate_windows,
        _WINDOW_SCHEMA,
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests from windows to verify that nothing was lost or added.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline, and
    ``loss_sha256`` covers the unescaped text under the loss mask. Partial digests cannot be merged,
    so a single task streams each conversation, holding only one batch of windows at a time.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conversation in groupby(rows, itemgetter("conv_id")):
            turns_hash, loss_hash = sha256(), sha256()
            counts = dict.fromkeys(
                ["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0
            )
            for window in conversation:
                for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    counts["n_turns"] += 1
                for span in window["loss_spans"]:
                    target = unescape(window["text"][span["start"] : span["end"]])
                    loss_hash.update(target.encode())
                    counts["loss_chars"] += len(target)
                counts["formatted_chars"] += len(window["text"])
                counts["n_windows"] += 1
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **counts, **digests}

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_rows(sorted_windows, compute_digests, _DIGEST_SCHEMA)


def _get_context_turns(turns: DataFrame, history: int) -> DataFrame:
    """Return the system turn and preceding turns for every section after a conversation's first.

    Only the turns at section boundaries are ranked per conversation, never all of its turns.
    """
    scratch = Scratch(turns.sparkSession, "chat")
    conv_spec = Window.partitionBy("at.conv_id")
    sections = (
        turns.select("at")
        .distinct()
        .withColumn("n_sections", count("*").over(conv_spec))
    )
    multi_section_turns = turns.join(
        broadcast_if_small(scratch.save(sections.where("n_sections > 1"))), "at"
    )

    section_spec = Window.partitionBy("at").orderBy(*_SORT_COLUMNS)
    boundary_turns = multi_section_turns.withColumns(
        {
            "place": row_number().over(section_spec),
            "size": count("*").over(Window.partitionBy("at")),
        }
    ).where(f"place = 1 OR place > size - {history}")
    ordered_conv_spec = conv_spec.orderBy("at.section", "place")
    is_system = (row_number().over(ordered_conv_spec) == 1) & (col("role") == "system")
    tagged_turns = boundary_turns.withColumn(
        "origin", when(is_system, _SYSTEM).otherwise(_HISTORY)
    )
    system_turn, history_turn = (
        when(col("origin") == origin, struct(*_SORT_COLUMNS, "origin"))
        for origin in (_SYSTEM, _HISTORY)
    )
    context = array_append(
        collect_list(history_turn).over(
            ordered_conv_spec.rowsBetween(-max(history, 1), -1)
        ),
        first(system_turn).over(
            ordered_conv_spec.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    first_turns = tagged_turns.withColumn("lent", context).where("place = 1")
    return first_turns.select("at", inline(array_compact("lent")))


@dataclass(frozen=True)
class _Turn:
    at: dict
    origin: int
    role: str
    head: str
    body: str
    n_tokens: int


def _measured(rows: Iterator[dict], encoder: Encoder) -> Iterator[_Turn]:
    while batch := list(islice(rows, _ENCODE_BATCH_SIZE)):
        serialized = [(f"{quote(row['role'])}\n", escape(row["text"])) for row in batch]
        token_counts = (
            encoder.encode(map("".join, serialized)).value_lengths().to_pylist()
        )
        for row, (role_line, body), token_count in zip(batch, serialized, token_counts):
            header = TURN_START + role_line
            n_tokens = token_count + _TURN_OVERHEAD_TOKENS
            yield _Turn(row["at"], row["origin"], row["role"], header, body, n_tokens)


def _split_into_windows(
    turns: Iterable[_Turn], budget: int, history: int
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the context turns and new turns of each window in a section, using token prefix sums."""
    system_turns, recent_turns, context, new_turns = [], [], [], []
    total_tokens = token_limit = 0
    for index, turn in enumerate(turns):
        if turn.origin == _OWN:
            if new_turns and total_tokens + turn.n_tokens > token_limit:
                yield context, new_turns
                new_turns = []
            if not new_turns:
                history_budget = budget - sum(t.n_tokens for t in (*system_turns, turn))
                suffix_sums = accumulate(t.n_tokens for t in reversed(recent_turns))
                context = (
                    system_turns
                    + recent_turns[sum(size > history_budget for size in suffix_sums) :]
                )
                token_limit = total_tokens + budget - sum(t.n_tokens for t in context)
            new_turns.append(turn)
            total_tokens += turn.n_tokens
        if index == 0 and turn.role == "system" and turn.origin != _HISTORY:
            system_turns = [turn]
        elif history:
            recent_turns = [*recent_turns, turn][-history:]
    yield context, new_turns


def _build_window(context: list[_Turn], new_turns: list[_Turn], budget: int) -> dict:
    turns = context + new_turns
    texts = [f"{turn.head}{turn.body}{TURN_END}\n" for turn in turns]
    offsets = list(accumulate(map(len, texts), initial=0))[len(context) :]
    n_tokens = sum(turn.n_tokens for turn in turns)
    return {
        "text": "".join(texts),
        "n_tokens": n_tokens,
        "n_repeated": len(context),
        "loss_spans": [
            {
                "start": offset + len(turn.head),
                "end": offset + len(turn.head) + len(turn.body),
            }
            for turn, offset in zip(new_turns, offsets)
            if turn.role == "assistant"
        ],
        "over_budget": n_tokens > budget,
    }
