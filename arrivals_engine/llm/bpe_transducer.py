"""A byte-level BPE tokenizer compiled, as it is used, into a deterministic transducer.

The states of the transducer hold all that later bytes can still change: the unfinished
suffixes of the text read so far that may grow into a longer token, the token before each
of them, and how many tokens each would take back. A transition reads one byte and is
annotated with the change in the number of tokens (negative when a longer token replaces
several short ones). Their sum over a text is exactly the number of tokens the tokenizer
gives, without building the tokens.

The tokenizer first cuts a text into pieces (words, numbers, symbols, white space) and
never merges across a cut, so every cut puts the transducer back into its start state. A
chunk that begins at a cut therefore maps every incoming state to the same result. Many
chunks run side by side in NumPy, and one prefix sum over the annotations composes them.

Transitions are worked out on first use and kept in a hash table of bounded size, which is
emptied when full; this affects speed only.
"""

from __future__ import annotations

import gc
import struct
from collections.abc import Sequence
from functools import lru_cache
from itertools import starmap

import numpy as np

from arrivals_engine.llm.bpe_pieces import PieceRule

NEVER = 1 << 30
CHUNK_BYTES = 512
TABLE_BITS = 22
MAX_TRANSITIONS = 600_000
#: Length of an unfinished suffix, the token before it, the tokens it would take back.
_OPEN_END = struct.Struct("<hih")
_HASH, _SHIFT = np.uint32(0x9E3779B1), np.uint32(32 - TABLE_BITS)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BpeTransducer:
    """Counts the tokens of texts for one byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        self.rule = PieceRule(tokenizer_file)
        model, special = self.rule.spec["model"], self.rule.special
        to_byte = _byte_of_symbol()
        self._ids = {
            bytes(to_byte[c] for c in token): i
            for token, i in model["vocab"].items()
            if token not in special
        }
        text_of = {i: t for t, i in self._ids.items()}
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._made_from: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = (self._ids[bytes(to_byte[c] for c in part)] for part in (left, right))
            self._merge_rank[a, b] = rank
            self._made_from[self._ids[text_of[a] + text_of[b]]] = (a, b, rank)
        self._beginnings = {t[:k] for t in self._ids for k in range(1, len(t))}
        self._edge = lru_cache(maxsize=None)(self._edge_tokens)
        self._reset()

    def _reset(self) -> None:
        self._states: dict[bytes, int] = {}
        self._packed: list[bytes] = []
        #: State and byte in the upper half; next state and change in tokens in the lower.
        self._table = np.full(1 << TABLE_BITS, -1, np.int64)
        self._moved: dict[int, int] = {}  # entries whose slot was taken
        self._known = 0
        self._state_of(b"", [(0, NEVER, 0)])

    def _state_of(self, suffix: bytes, open_ends: list[tuple[int, int, int]]) -> int:
        packed = b"".join(starmap(_OPEN_END.pack, open_ends)) + suffix
        number = self._states.setdefault(packed, len(self._packed))
        if number == len(self._packed):
            self._packed.append(packed)
        return number

    def _edge_tokens(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of a token while it is merged, and when each goes."""
        steps = [(token, NEVER)]
        while token in self._made_from:
            rank = self._made_from[token][2]
            token = self._made_from[token][side]
            steps.append((token, rank))
        return steps[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours as they are."""
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_goes), (b, b_goes) = lefts[i], rights[j]
            rank = self._merge_rank.get((a, b))
            if rank is not None and rank < a_goes and rank <= b_goes:
                return False
            if a_goes == b_goes == NEVER:
                return True
            if a_goes <= b_goes:
                i += 1
            else:
                j += 1

    def _transition(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and the change in the number of tokens."""
        packed = self._packed[state]
        # the last open end is as long as the suffix, which follows it
        size = next(k for k in range(_OPEN_END.size, len(packed) + 1, _OPEN_END.size)
                    if _OPEN_END.unpack_from(packed, k - _OPEN_END.size)[0] == len(packed) - k)
        open_ends = _OPEN_END.iter_unpack(packed[:size])
        suffix = packed[size:] + bytes((byte,))
        n, grown = len(suffix), []
        token = change = None
        for length, before, taken_back in open_ends:
            end = suffix[n - length - 1 :]
            if token is None:
                found = self._ids.get(end)
                if found is not None and (before == NEVER or self._stay_apart(before, found)):
                    token, change = found, 1 - taken_back
            if end in self._beginnings:
                grown.append((length + 1, before, taken_back))
        ends = [(0, token, 0), *((k, before, back + change) for k, before, back in grown)]
        return self._state_of(suffix[n - ends[-1][0] :], ends), change

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Entries of the transitions, adding those that are met for the first time."""
        slots = (keys.astype(np.uint32) * _HASH) >> _SHIFT
        entries = self._table[slots]
        wrong = np.flatnonzero((entries >> 32) != keys)
        if wrong.size:
            keys, slots = keys[wrong].tolist(), slots[wrong].tolist()
            entries[wrong] = [self._probe(k, s) for k, s in zip(keys, slots, strict=True)]
        return entries

    def _probe(self, key: int, slot: int) -> int:
        entry = self._moved.get(key)
        if entry is None:
            entry = int(self._table[slot])
            if entry >> 32 != key:
                state, change = self._transition(key >> 8, key & 255)
                free, entry = entry == -1, key << 32 | state << 10 | change + 512
                self._known += 1
                if free:
                    self._table[slot] = entry
                else:
                    self._moved[key] = entry
        return entry

    def _changes(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The annotation of the transition at every byte; cuts: where pieces begin."""
        if self._known > MAX_TRANSITIONS:
            self._reset()
        begins = np.flatnonzero(cuts)
        wanted = np.arange(0, len(data), CHUNK_BYTES)
        at = np.unique(begins[np.minimum(np.searchsorted(begins, wanted), len(begins) - 1)])
        lengths = np.diff(at, append=len(data))
        order = np.argsort(-lengths, kind="stable")
        at, lengths = at[order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        passed = np.empty(len(data), np.uint32)
        states = np.zeros(len(at), np.int64)  # times 256
        carry_on = np.where(cuts, 0, -1)
        for step, n in enumerate(running.tolist()):
            place = at[:n] + step
            entries = self._look_up((states[:n] & carry_on[place]) | data[place])
            passed[place] = entries
            states[:n] = (entries & 0xFFFFFC00) >> 2
        return (passed & 1023).astype(np.int16) - 512

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """Tokens of each text, as the tokenizer gives them without added tokens.

        Strings of special tokens inside a text count as one token. None counts as empty.
        """
        parts, owner, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = self.rule.split_special(text)
            extra[i] = len(own) // 2  # every other part is a special token
            for part in own[::2]:
                if part:
                    parts.append(part)
                    owner.append(i)
        if parts:
            np.add.at(extra, owner, self._count_parts(parts))
        return extra

    def _count_parts(self, parts: Sequence[str]) -> np.ndarray:
        collecting = gc.isenabled()
        gc.disable()  # the many small tuples of new states hold no cycles
        try:
            joined, marks, begins = self.rule.join(parts)
            data = np.frombuffer(joined.encode(), np.uint8)
            cuts = np.zeros(len(data), bool)
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            cuts[heads] = begins
            total = np.cumsum(self._changes(data, cuts), dtype=np.int64)[heads[marks]]
            return np.diff(total, prepend=0) - 1  # each mark between texts is one token
        finally:
            if collecting:
                gc.enable()
