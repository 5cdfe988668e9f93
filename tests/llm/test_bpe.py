import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from innledger.llm import queries
from innledger.llm.bpe import Decoder, Encoder, Vocabulary, count_tokens, decode, encode
from innledger.llm.transducer import Transducer, TransducerTable, Utf8StreamDecoder
from tests.llm.corpus import documents, sort_rows, table, with_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows

ANY_TEXT = st.text(st.characters(exclude_categories=["Cn", "Cs"])) | st.text(
    "a's \n\t1.\x1c\x85é"
)
BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@given(st.lists(ANY_TEXT, max_size=5))
@settings(deadline=None)
def test_encoder_matches_tiktoken(encoder, library_encoding, texts):
    assert encoder.encode(texts).to_pylist() == list(
        map(library_encoding.encode_ordinary, texts)
    )


def test_batch_encoding_matches_per_piece_encoding(vocabulary):
    transducer = Transducer(vocabulary.ranks)
    rng = random.Random(0)
    transducer_table = TransducerTable(transducer, max_arcs=3000)
    for _ in range(4):
        pieces = [
            bytes(rng.choices(b"eth \xc3\xa9", k=rng.randrange(25))) for _ in range(500)
        ]
        assert transducer_table.encode(pa.array(pieces)).to_pylist() == list(
            map(transducer.encode, pieces)
        )


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6),
)
@settings(deadline=None)
def test_arbitrary_ranks_match_tiktoken_with_state_eviction(tokens, text):
    ranks = BYTES | {token.encode(): 256 + index for index, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "tiny", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    packed_ids = Transducer(ranks, max_arcs=7).encode(text.encode())
    assert np.frombuffer(packed_ids, np.intc).tolist() == reference.encode_ordinary(
        text
    )


def test_multilingual_vocabulary_matches_tiktoken():
    multilingual_vocab = Vocabulary.load(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )
    reference = tiktoken.Encoding(
        "multi",
        pat_str=multilingual_vocab.pattern,
        mergeable_ranks=multilingual_vocab.ranks,
        special_tokens={},
    )
    text = "Grüße, 世界! Привет ... ½"
    assert Encoder(multilingual_vocab).encode([text]).to_pylist() == [
        reference.encode_ordinary(text)
    ]


@pytest.mark.parametrize("unit", [b"a", b"-", b"theory", "é".encode()])
def test_transducer_lookahead_is_bounded(vocabulary, unit):
    transducer = Transducer(vocabulary.ranks)
    state = b""
    for byte in unit * 600:
        _, state = transducer.step(state, byte)
        assert len(state) <= 256


@given(
    st.lists(
        st.binary(max_size=3)
        | st.sampled_from([b"\xf0\x9f", b"\x98", b"\x80", b"\xe2"])
    )
)
@settings(deadline=None)
def test_streaming_utf8_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_multibyte_character_is_emitted_on_final_token(vocabulary):
    ids = [np.array([vocabulary.ranks[bytes([byte])]]) for byte in "a😀".encode()]
    assert list(Decoder(vocabulary).stream(ids)) == ["a", "", "", "", "😀", ""]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0}, "broken")


def test_edge_case_rows_round_trip(spark, vocabulary, library_encoding):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> 日本\x00"),
        (3, "twice"),
        (3, "twice"),
    ]
    rows.append((4, "long text " * 120_000 + "x" * 20_000))
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")
    result = count_tokens(
        decode(encode(docs, vocabulary), vocabulary, into="back"), vocabulary
    )
    encoded = [
        (i, text or "", library_encoding.encode_ordinary(text or ""))
        for i, text in rows
    ]
    expected = [(i, text, ids, len(ids), "mine") for i, text, ids in encoded]
    assert collect_sorted_rows(
        result, "doc_id", "back", "token_ids", "n_tokens", "key"
    ) == sort_rows(expected)
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_invalid_input_decodes_to_replacement_characters(spark, vocabulary):
    a_id = vocabulary.ranks[b"a"]
    lead_byte_id = vocabulary.ranks[b"\xe2"]
    rows = [(1, None), (2, []), (3, [a_id, None, -5, 10**6]), (4, [a_id, lead_byte_id])]
    decoded = decode(table(spark, "id int, token_ids array<int>", rows), vocabulary)
    assert [text for _, text in collect_sorted_rows(decoded, "id", "text")] == [
        "",
        "",
        "a���",
        "a�",
    ]
    invalid_utf8_df = spark.sql("SELECT string(x'61ff') AS text")
    assert collect_sorted_rows(
        decode(encode(invalid_utf8_df, vocabulary), vocabulary), "text"
    ) == [("a�",)]


def test_sample_matches_tiktoken_without_shuffle(spark, sample_dir, library_encoding):
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library_encoding.encode_ordinary(doc["text"])
        hash_inputs = (" ".join(map(str, ids)), doc["text"])
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc["doc_id"], len(ids), *digests))
    result = queries.bpe_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result) == sorted(expected)
    plan = get_query_plan(result)
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("there_and_back(") == 1
