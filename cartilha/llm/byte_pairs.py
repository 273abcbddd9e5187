"""Byte-level BPE whose merges are ordered by a hierarchical bitmap of ranks.

A batch of pre-tokens shares one linked list and one priority queue. Find-first-set picks the lowest
rank, and all non-stale positions in its bucket merge at once. The number of steps thus depends on
the vocabulary rather than the text, and a million-letter pre-token has the same per-byte cost as
ordinary words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import regex

from cartilha.llm.columns import slice_by_size

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are serialized as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Approximate batch size in bytes for one linked list. A longer pre-token is never split.
_LIST_BYTES = 2**20

_MEMO_ENTRIES = 400_000
_MAX_CACHED_PRETOKEN_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load one base64 token and rank per line. `folder` defaults to `$TOKENIZER_DIR`."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class RankQueue:
    """A bucket priority queue of positions, popped lowest rank first.

    A bitmap of 256-bit words has one bit per rank to mark non-empty buckets. A summary bitmap has
    one bit per word to mark nonzero words.
    """

    def __init__(self, num_ranks: int):
        self._limit = num_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._words = [0] * ((num_ranks >> 8) + 1)
        self._summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position in its rank's bucket, skipping out-of-range ranks."""
        order = ranks.argsort()[: np.count_nonzero(ranks < self._limit)]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        spans = pairwise([*starts, len(ranks)])
        for rank, (start, end) in zip(ranks[starts].tolist(), spans, strict=True):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._words[rank >> 8] |= 1 << (rank & 255)
                self._summary |= 1 << (rank >> 8)
            self._buckets[rank].append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop `(rank, positions)` until empty, including entries pushed during iteration."""
        while self._summary:
            word = _lowest_set_bit(self._summary)
            bit = _lowest_set_bit(self._words[word])
            self._words[word] ^= 1 << bit
            if not self._words[word]:
                self._summary ^= 1 << word
            rank = (word << 8) + bit
            yield rank, np.concatenate(self._buckets.pop(rank))


class Codec:
    """Encodes text as packed token ids and decodes them. Not thread-safe."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._merges = _MergeRanks(self._ranks)
        self._memo = _PretokenCache()
        self.pre_tokens = regex.compile(vocabulary.pattern).findall
        self.tokens = np.full(self._merges.none, None)
        for token, rank in self._ranks.items():
            self.tokens[rank] = token

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Encode a batch of texts. Sharing merge steps is much faster than encoding one by one."""
        encoded = [
            list(map(self._memo.__getitem__, self.pre_tokens(text))) for text in texts
        ]
        self._memo.settle(self._encode_pieces)
        return list(map(b"".join, encoded))

    def decode(self, packed_ids: bytes) -> bytes:
        return b"".join(self.tokens[np.frombuffer(packed_ids, ID_TYPE)].tolist())

    def _encode_pieces(self, pretokens: Sequence[bytes]) -> Iterator[bytes]:
        for batch_slice in slice_by_size(map(len, pretokens), _LIST_BYTES):
            merged = _TokenLinkedList(pretokens[batch_slice], self._merges).merge_all()
            for pretoken, ids in zip(pretokens[batch_slice], merged, strict=True):
                # A pre-token in the vocabulary is a single token, even if no merges produce it.
                token_id = self._ranks.get(pretoken)
                yield (
                    ids
                    if token_id is None
                    else token_id.to_bytes(ID_TYPE.itemsize, "little")
                )


class _MergeRanks:
    """Merge ranks by token pair. Unmergeable pairs map to `none`, a sentinel above all ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        self.of_bytes = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        entries = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._ranks = np.array(
            [*sorted(entries), (2**63 - 1, self.none)]
        ).T.copy()

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self.none
        )


class _TokenLinkedList:
    """A batch of pre-tokens in one doubly linked list, delimited by unmergeable separators.

    Each node is indexed by the position of its first byte. `_pairs` holds the merge rank of each
    node and its successor.
    """

    _ABSORBED = -1

    def __init__(self, pretokens: Sequence[bytes], merges: _MergeRanks):
        self._merges = merges
        self._gaps = np.cumsum([0, *(len(pretoken) + 1 for pretoken in pretokens)])
        self._ids = merges.of_bytes[
            np.frombuffer(b" ".join([b"", *pretokens, b""]), np.uint8)
        ]
        self._ids[self._gaps] = merges.none
        positions = np.arange(len(self._ids))
        self._before = positions - 1
        self._after = positions + 1
        self._pairs = merges.rank(self._ids[:-1], self._ids[1:])
        self._queue = RankQueue(merges.none)
        self._queue.push(self._pairs, positions[:-1])

    def merge_all(self) -> list[bytes]:
        """Apply all merges and return the packed token ids of each pre-token."""
        for rank, starts in self._queue.drain():
            # Skip stale entries, where either node was merged after the pair was enqueued.
            starts = starts[self._pairs[starts] == rank]
            if len(starts):
                starts.sort()
                self._merge(rank, starts)
        ids = self._ids[self._ids != self._ABSORBED].astype(ID_TYPE)
        offsets = np.flatnonzero(ids == self._merges.none) * ID_TYPE.itemsize
        packed = ids.tobytes()
        return [
            packed[start + ID_TYPE.itemsize : end]
            for start, end in pairwise(offsets.tolist())
        ]

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        """Merge the nodes at these sorted positions with their successors, as if sequentially."""
        starts = self._without_overlaps(candidates)
        lefts = self._before[starts]
        ends = self._after[self._after[starts]]
        left_ids = self._ids[lefts]
        adjacent = (ends[:-1] == starts[1:]).nonzero()[0]
        if len(adjacent):
            lefts[adjacent + 1], left_ids[adjacent + 1] = starts[adjacent], rank
        left_ranks = self._merges.rank(left_ids, rank)
        right_ranks = self._merges.rank(rank, self._ids[ends])

        # If a merge creates a lower-rank pair, defer the remaining merges in that pre-token.
        preempts = np.minimum(left_ranks, right_ranks) < rank
        if np.count_nonzero(preempts):
            prior_count = preempts.cumsum() - preempts
            pretoken_idx = self._gaps.searchsorted(starts)
            is_ready = (
                prior_count == prior_count[pretoken_idx.searchsorted(pretoken_idx)]
            )
            starts = starts[is_ready]
            lefts = lefts[is_ready]
            ends = ends[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]
            self._queue.push(np.full(len(candidates), rank), candidates)

        successors = self._after[starts]
        self._ids[starts], self._ids[successors] = rank, self._ABSORBED
        self._after[starts], self._before[ends] = ends, starts
        self._pairs[successors] = self._merges.none
        self._pairs[starts] = right_ranks
        self._pairs[lefts] = left_ranks
        self._queue.push(
            np.concatenate([left_ranks, right_ranks]), np.concatenate([lefts, starts])
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in `aaaa`, by keeping every other one from the left."""
        overlaps = self._after[starts[:-1]] == starts[1:]
        if not np.count_nonzero(overlaps):
            return starts
        indices = np.arange(len(starts))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return starts[(indices - run_starts) % 2 == 0]


class _PretokenCache(dict):
    """Caches packed ids of short pre-tokens. A miss returns an empty buffer that `settle` fills."""

    def __init__(self):
        self._pieces: list[bytes] = []
        self._blanks: list[bytearray] = []

    def __missing__(self, pretoken: str) -> bytearray:
        self._pieces.append(pretoken.encode())
        self._blanks.append(placeholder := bytearray())
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self[pretoken] = placeholder
        return placeholder

    def settle(self, encode: Callable[[Sequence[bytes]], Iterable[bytes]]) -> None:
        """Encode the pending pre-tokens and fill their placeholders.

        When over capacity, evict the newest entries, since common words tend to be cached early.
        """
        for placeholder, ids in zip(self._blanks, encode(self._pieces), strict=True):
            placeholder[:] = ids
        self._pieces, self._blanks = [], []
        while len(self) > _MEMO_ENTRIES:
            self.popitem()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
