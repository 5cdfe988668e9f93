"""State machines for byte-level BPE: encoding bytes to tokens and decoding bytes to characters.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). A nondeterministic transducer can therefore propose token boundaries and
validate each against the previous token. :class:`Transducer` is its subset construction, built
lazily as the input requires.
"""

from array import array
from collections.abc import Callable, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from innledger.llm.batches import to_list_array, counts_to_offsets

_NO_RANK = 1 << 62
_END_SYMBOL = 256
"""Sentinel symbol that follows the last byte of a piece."""

_MIN_VECTORIZED_PIECES = 64


class BoundedCache(dict):
    """A cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable, max_size: int) -> None:
        self._compute = compute
        self._most = max_size

    def __missing__(self, key: object) -> object:
        value = self._compute(key)
        if len(self) >= self._most:
            self.clear()
        self[key] = value
        return value


class Transducer:
    """A streaming BPE encoder that emits each token as soon as no further byte can change it.

    A candidate is an offset in the pending bytes where an incomplete token may start, together with
    the encoding of the preceding bytes. A state is the set of all candidates; the pending bytes
    determine it and so serve as its key. Tokens are emitted up to the last boundary shared by all
    candidates. The lookahead is bounded by the vocabulary, not by the input. The arc cache is
    cleared at ``max_arcs`` entries, which bounds memory without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 20_000) -> None:
        self._ranks = ranks
        self._prefixes = {token[:n] for token in ranks for n in range(len(token))}
        self._ends = BoundedCache(self._token_ends, 8 * max_arcs)
        self._arcs = BoundedCache(lambda arc: self.step(*arc), max_arcs)

    def encode(self, piece: bytes) -> bytes:
        """Return the piece's token ids, packed as C ints."""
        state, packed = b"", bytearray()
        for symbol in chain(piece, [_END_SYMBOL]):
            output, state = self._arcs[state, symbol]
            packed += output
        return bytes(packed)

    def step(self, state: bytes, symbol: int) -> tuple[bytes, bytes]:
        """Return the packed ids a symbol emits and the next state. The initial state is empty."""
        if symbol == _END_SYMBOL:
            return self._packed_ids(state), b""
        pending = state + bytes([symbol])
        n_stable = self._certain_bytes(pending)
        return self._packed_ids(pending[:n_stable]) if n_stable else b"", pending[
            n_stable:
        ]

    def _certain_bytes(self, pending: bytes) -> int:
        shared_mask = self._ends[pending]
        for start in range(len(pending)):
            if pending[start:] in self._prefixes:
                shared_mask &= self._ends[pending[:start]]
        return shared_mask.bit_length() - 1

    def _token_ends(self, data: bytes) -> int:
        """Return a bitmask with bit n set if a token ends after n bytes. Bit 0 is always set."""
        end_bit = 1 << len(data)
        for start in range(len(data)):
            if data[start:] in self._ranks:
                prefix_mask = self._ends[data[:start]]
                prev_start = (prefix_mask ^ 1 << start).bit_length() - 1
                if prev_start <= 0:
                    return self._merged(data)
                if (
                    self._ends[data[prev_start:]]
                    == (prefix_mask | end_bit) >> prev_start
                ):
                    return prefix_mask | end_bit
        return end_bit

    def _merged(self, data: bytes) -> int:
        """Apply BPE merges to the bytes of at most two tokens: lowest rank first, then leftmost."""
        get_rank = self._ranks.get
        ends = list(range(len(data) + 1))
        ranks = [get_rank(data[i : i + 2], _NO_RANK) for i in ends[:-2]]
        while ranks and (min_rank := min(ranks)) != _NO_RANK:
            i = ranks.index(min_rank)
            del ends[i + 1], ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(data[ends[i - 1] : ends[i + 1]], _NO_RANK)
            if i < len(ranks):
                ranks[i] = get_rank(data[ends[i] : ends[i + 2]], _NO_RANK)
        return sum(1 << end for end in ends)

    def _packed_ids(self, data: bytes) -> bytes:
        boundary_mask = self._ends[data]
        ends = (end for end in range(len(data) + 1) if boundary_mask >> end & 1)
        return array("i", [self._ranks[data[a:b]] for a, b in pairwise(ends)]).tobytes()


class TransducerTable:
    """A :class:`Transducer`'s transition table as sorted arrays, for vectorized batch encoding."""

    def __init__(self, transducer: Transducer, max_arcs: int = 650_000) -> None:
        self._transducer = transducer
        self._max_arcs = max_arcs
        self._forget()

    def encode(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each piece."""
        if len(self._keys) > self._max_arcs:
            self._forget()
        lengths = pc.binary_length(pieces).to_numpy()
        data = pc.binary_join(to_list_array(pieces, [len(pieces)]), b"")[0].as_py()
        symbols = np.insert(
            np.frombuffer(data, np.uint8).astype(np.int16),
            lengths.cumsum(),
            _END_SYMBOL,
        )
        output_ids = np.zeros(len(symbols), np.int32)
        offsets = counts_to_offsets(lengths + 1)

        cursors, states = offsets[:-1], np.zeros(len(pieces), np.int64)
        while len(cursors) >= _MIN_VECTORIZED_PIECES:
            next_states, output_ids[cursors] = self._follow(
                states * (_END_SYMBOL + 1) + symbols[cursors]
            )
            is_active = symbols[cursors] != _END_SYMBOL
            cursors, states = cursors[is_active] + 1, next_states[is_active]

        # Finish the few longest pieces one at a time, resuming from their current states.
        ends = offsets[offsets.searchsorted(cursors, "right")] - 1
        tail_outputs = [
            self._transducer.encode(
                self._pending[state] + symbols[a:b].astype(np.uint8).tobytes()
            )
            for state, a, b in zip(states, cursors, ends)
        ]
        output_ids[cursors] = len(self._outputs) + np.arange(len(cursors))
        outputs = pa.array([*self._outputs, *tail_outputs], pa.binary()).take(
            output_ids
        )
        return pc.binary_join(to_list_array(outputs, lengths + 1), b"")

    def _follow(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and output id for each key, building any missing arcs first."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        arc_idx = self._keys.searchsorted(unique_keys)
        is_new = self._keys[arc_idx] != unique_keys
        if is_new.any():
            new_arcs = [self._arc(key) for key in unique_keys[is_new].tolist()]
            self._keys = np.insert(self._keys, arc_idx[is_new], unique_keys[is_new])
            self._arcs = np.insert(self._arcs, arc_idx[is_new], new_arcs)
            arc_idx += is_new.cumsum() - is_new
        return np.divmod(self._arcs[arc_idx][inverse], 1 << 32)

    def _arc(self, key: int) -> int:
        state, symbol = divmod(key, _END_SYMBOL + 1)
        output, pending = self._transducer.step(self._pending[state], symbol)
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending] << 32 | self._outputs.setdefault(
            output, len(self._outputs)
        )

    def _forget(self) -> None:
        self._keys, self._arcs = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int64
        )
        self._pending, self._states, self._outputs = [b""], {b"": 0}, {b"": 0}


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder that buffers an incomplete trailing character.

    The state is the number of continuation bytes still expected plus that character's bytes so far.
    Malformed bytes are replaced with U+FFFD, with the same result however the input is chunked.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        n_remaining = n_read = 0
        # UTF-8 is self-synchronizing: the last three bytes determine the decoder state.
        for byte in data[-3:]:
            if n_remaining and 0x80 <= byte <= 0xBF:
                n_remaining, n_read = n_remaining - 1, n_read + 1
            elif 0xC2 <= byte <= 0xF4:
                n_remaining = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                n_read = 1
            else:
                n_remaining = 0
        n_complete = len(data) - n_read if n_remaining else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
