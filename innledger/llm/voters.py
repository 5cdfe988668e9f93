"""Labeling functions for toxicity: lexicons and regex patterns that each vote or abstain.

A lexicon is a list of cues. A cue is a lowercase word, or a 3 to 8 letter prefix followed by ``*``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from innledger.llm.words import NOT_PUNCTUATION, Words

STEM_LENGTHS = range(3, 9)


class TokenizedChunk:
    """A chunk of texts tokenized into dictionary-encoded words."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(pc.utf8_lower(texts), NOT_PUNCTUATION)
        encoded = words.take(np.arange(words.bounds[-1])).dictionary_encode()
        self.texts = texts
        self.n_words = words.counts()
        self.owners = words.owners()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        # A word shorter than the stem length is its own stem, so it cannot match a longer cue.
        stems = (
            pc.utf8_slice_codeunits(self.distinct, 0, length) for length in STEM_LENGTHS
        )
        forms = [
            self.distinct,
            *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
        ]
        self._forms = pa.concat_arrays(forms).dictionary_encode()

    def cues(self, lexicon: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each matched word's text index and its lexicon index per form (-1 if no match)."""
        cue_idx = pc.index_in(
            self._forms.dictionary, pa.array(lexicon, pa.string())
        ).fill_null(-1)
        by_form = (
            cue_idx.take(self._forms.indices)
            .to_numpy()
            .reshape(1 + len(STEM_LENGTHS), -1)
        )
        matched_idx = np.flatnonzero((by_form.max(axis=0) >= 0).take(self.codes))
        return self.owners[matched_idx], by_form[:, self.codes[matched_idx]].T


@dataclass(frozen=True)
class Lexicon:
    """Votes if the words matching a cue reach both the count ``least`` and fraction ``share``."""

    name: str
    cues: tuple[str, ...]
    least: int = 1
    share: float = 0.0
    for_toxic: bool = True

    def votes(self, chunk: TokenizedChunk) -> np.ndarray:
        match_counts = np.bincount(chunk.cues(self.cues)[0], minlength=len(chunk.texts))
        return match_counts >= np.maximum(self.least, self.share * chunk.n_words)


@dataclass(frozen=True)
class Pattern:
    """Votes if a regular expression (RE2 syntax, linear time) matches anywhere in the text."""

    name: str
    expression: str
    for_toxic: bool = True

    def votes(self, chunk: TokenizedChunk) -> np.ndarray:
        return pc.match_substring_regex(chunk.texts, self.expression).to_numpy(
            zero_copy_only=False
        )


Voter = Lexicon | Pattern


def _lexicon(name: str, cues: str, for_toxic: bool = True) -> Lexicon:
    return Lexicon(name, tuple(cues.split()), for_toxic=for_toxic)


# Common abusive and polite English terms, plus writing patterns associated with abuse.
DEFAULT_VOTERS: tuple[Voter, ...] = (
    _lexicon(
        "insults", "clown cretin* dumb fool idiot* imbecile* jerk loser* moron* stupid*"
    ),
    _lexicon(
        "contempt", "disgust* filth* garbage pathetic scum* trash vermin vile worthless"
    ),
    _lexicon("profanity", "asshole* bastard* bitch* bullshit crap damn fuck* shit*"),
    _lexicon(
        "courtesy", "grateful kindly please regards sincerely thank* welcome", False
    ),
    Pattern(
        "put-down", r"(?i)\b(you suck|you('re| are) (such )?an? \w+!|shut up|get lost)"
    ),
    Pattern("threat", r"(?i)\b((kill|hurt|hate) you(rself)?|go to hell|drop dead)\b"),
    Pattern(
        "masked word",
        r"(?i)\b(f[*#]+c?k|sh[*#!1]t|b[*#!1]tch|[1!]d[i1!][o0]t|m0r[o0]n)",
    ),
    Pattern("shouting", r"([A-Z]{3,}[ ,!]+){4}"),
    Pattern("exclamations", r"[!?]{3}"),
)
