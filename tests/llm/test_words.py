import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from innledger.llm.batches import CHUNK_BYTES, iter_chunks
from innledger.llm.words import Words, minimiser_runs

TEXTS = st.lists(st.none() | st.text("ab é\x00\t\n\x0b 😀", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    all_words = [word for text in expected for word in text]
    assert words.counts().tolist() == [len(text) for text in expected]
    assert words.take(np.arange(len(all_words))).to_pylist() == all_words
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(all_words)) == len(set(zip(all_words, hashes)))


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=30), max_size=4))
@settings(deadline=None)
def test_runs_cover_each_window_once_and_equal_windows_share_a_minimiser(texts):
    words = Words.of(pa.array([" ".join(text) for text in texts], pa.string()))
    runs = minimiser_runs(words, words.hashes(), window=5, gram=2)
    seen, minimisers = [], {}
    for text, start, n_words, minimiser in zip(*vars(runs).values()):
        assert n_words < 10
        for pos in range(start, start + n_words - 4):
            seen.append((text, pos))
            window = tuple(texts[text][pos : pos + 5])
            assert minimisers.setdefault(window, minimiser) == minimiser
    assert seen == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 4)
    ]


def test_chunking_never_splits_a_row():
    texts = ["a", None, "b" * 3 * CHUNK_BYTES, "", "c"]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    assert [chunk["text"].to_pylist() for chunk in iter_chunks(batches)] == [
        texts[:3],
        texts[3:],
    ]
