"""Word shingles and their one-permutation MinHash sketches."""

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct `width`-word shingles, ASCII-lowercased. Shorter text is one shingle."""
    words = text.lower().split()
    return set(
        zip(*(words[start:] for start in range(min(width, len(words)))), strict=False)
    )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. Hash order is the MinHash permutation."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(min(width, len(words)), 1)
    num_shingles = len(words) - width + 1
    hashes = np.sort(
        _combine_hashes(
            [hashes[start : start + num_shingles] for start in range(width)]
        )
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words, with at least eight bits per hash. Each hash toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
    difference (Sandes, Teodoro and Melo, 2020). The length is a power of two, and XORing the two
    halves gives the bitmap of half the length.
    """
    num_bits = max(8 << len(hashes).bit_length(), 64)
    counts = np.bincount(
        (hashes & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(counts & 1).view(np.int64)


class MinHasher:
    """One-permutation hashing with optimal densification (Shrivastava, 2017).

    The hash range is split into bins, and each bin keeps its minimum hash. An empty bin probes the
    others in its own random order, fixed across documents, and copies the first non-empty one.
    The probability that two sketches agree in a bin then equals their Jaccard similarity.
    """

    def __init__(self, width: int, bands: int, band_bins: int, seed: int = 0):
        num_bins = bands * band_bins
        self._width, self._bands = width, bands
        self._bin_starts = np.arange(num_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // num_bins
        )
        # Entry (i, j) is the position of bin j in the probe sequence of bin i.
        probe_ranks = np.tile(np.arange(num_bins, dtype=np.uint16), (num_bins, 1))
        self._attempts = np.random.default_rng(seed).permuted(probe_ranks, axis=1)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return one MinHash value per bin. `hashes` must be non-empty and sorted ascending."""
        min_indices = hashes.searchsorted(self._bin_starts)
        is_filled = min_indices < np.append(min_indices[1:], len(hashes))
        source_bins = self._attempts[~is_filled][:, is_filled].argmin(axis=1)
        min_indices[~is_filled] = min_indices[is_filled][source_bins]
        return hashes[min_indices]

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray | None]:
        """Return the shingle set's size, its 128-bit digest and its LSH bucket in each band."""
        hashes = shingle_hashes(text, self._width)
        digest = xxh3_128_digest(hashes.tobytes())
        if not len(hashes):
            return 0, digest, None
        banded_signature = self.signature(hashes).reshape(-1, self._bands)
        buckets = _combine_hashes(
            [np.arange(self._bands, dtype=np.uint64), *banded_signature]
        )
        return len(hashes), digest, buckets.view(np.int64)


def _combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into an order-dependent hash."""
    state = np.zeros(len(hash_arrays[0]), np.uint64)
    for hashes in hash_arrays:
        state += hashes
        state = (state ^ (state >> 30)) * _HASH_MULTIPLIERS[0]
        state = (state ^ (state >> 27)) * _HASH_MULTIPLIERS[1]
        state ^= state >> 31
    return state
