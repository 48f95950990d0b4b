"""Vectorized word splitting, shingling and term counting over chunks of texts.

Results are flat NumPy arrays, with the values for text ``i`` at ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of the UTF-8 bytes that can be part of a word. Both accept all non-ASCII characters.
IS_NON_SPACE_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
IS_ALPHANUMERIC_BYTE = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to ``2 ** bits`` buckets by their most significant bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths.cumsum() + lengths, lengths
    )


def is_first(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(is_first(values))
    return starts, np.diff(starts, append=len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort keys below ``2 ** 31``, several times as fast as ``np.argsort``."""
    return np.sort((keys << 32) | np.arange(len(keys))) & 0xFFFFFFFF


class SortedHashes:
    """Sorted hashes with a bitmap prefilter that skips the binary search for most misses."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._bits = min(len(hashes).bit_length() + 5, 26)
        self._occupied = np.zeros(1 << self._bits, bool)
        self._occupied[top_bits(hashes, self._bits)] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as indices into ``queries`` and indices into ``self.hashes``."""
        candidates = np.flatnonzero(self._occupied.take(top_bits(queries, self._bits)))
        starts = self.hashes.searchsorted(queries[candidates])
        counts = self.hashes.searchsorted(queries[candidates], "right") - starts
        return np.repeat(candidates, counts), expand_ranges(starts, counts)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, and their offsets."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric segments into binary values, which Spark transfers far faster than arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets that were passed to :func:`pack_binary`."""
    data, offsets = to_utf8_buffer(
        column.cast(pa.large_binary()).view(pa.large_string())
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


@dataclass(frozen=True)
class Words:
    """The words in a chunk of texts, stored as byte ranges into a shared buffer."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray = IS_NON_SPACE_BYTE
    ) -> "Words":
        data, text_offsets = to_utf8_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, starts.searchsorted(text_offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_lane(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            lane = uint64_view[positions] & _LOW_BYTE_MASKS.take(
                bytes_left, mode="clip"
            )
            return mix64(lane + bytes_left.view(np.uint64) * _GOLDEN_RATIO)

        lengths = self.ends - self.starts
        hashes = hash_lane(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_lanes = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_lanes)
        lane_offsets = 8 * expand_ranges(np.ones_like(long_words), extra_lanes)
        np.add.at(
            hashes,
            word_idx,
            hash_lane(
                self.starts[word_idx] + lane_offsets, lengths[word_idx] - lane_offsets
            ),
        )
        return hashes

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles.

        A text with fewer words yields a single shingle, and a text without words yields none.
        """
        counts = np.diff(self.offsets)
        starts = lengths_to_offsets(counts + width)
        padded_hashes = np.zeros(starts[-1] + width, np.uint64)
        padded_hashes[expand_ranges(starts[:-1], counts)] = self.hashes()
        shingles = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            shingles *= _GOLDEN_RATIO
            shingles += padded_hashes[shift : shift + len(shingles)]
        shingles = mix64(shingles)
        ends = starts[:-1] + np.maximum(counts - width + 1, counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in zip(starts, ends)
        )
        return [hashes[is_first(hashes)] for hashes in sorted_shingles]


@dataclass(frozen=True)
class TermMatrix:
    """A sparse (CSR) document-term matrix with one row per text and sorted terms in each row."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, rows: np.ndarray, terms: np.ndarray, n_rows: int) -> "TermMatrix":
        """Count the occurrences of each (row, term) pair. Terms must be below ``2 ** 32``."""
        keys = (rows << 32) | terms
        keys.sort()
        run_starts, counts = find_runs(keys)
        keys = keys[run_starts]
        return cls(
            keys.searchsorted(np.arange(n_rows + 1) << 32), keys & 0xFFFFFFFF, counts
        )

    @classmethod
    def stack(cls, matrices: Iterable["TermMatrix"]) -> "TermMatrix":
        parts = [
            (np.diff(matrix.offsets), matrix.terms, matrix.values)
            for matrix in matrices
        ]
        lengths, terms, values = map(np.concatenate, zip(*parts))
        return cls(lengths_to_offsets(lengths), terms, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(self.offsets.tolist()):
            yield self.terms[start:end], self.values[start:end]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply row by row, so that results do not depend on how texts are chunked."""
        product = np.zeros((len(self), dense.shape[1]), dense.dtype)
        for row, (terms, values) in enumerate(self):
            product[row] = values @ dense.take(terms, axis=0)
        return product

    def dense(
        self, n_terms: int, start_row: int = 0, n_rows: int | None = None
    ) -> np.ndarray:
        """Return ``n_rows`` rows from ``start_row`` as a dense array (all rows by default)."""
        offsets = self.offsets[start_row:][: None if n_rows is None else n_rows + 1]
        entries = slice(offsets[0], offsets[-1])
        matrix = np.zeros((len(offsets) - 1, n_terms), np.float32)
        matrix[offsets_to_segment_ids(offsets), self.terms[entries]] = self.values[
            entries
        ]
        return matrix

    def tf_idf(
        self, idf: np.ndarray, term_groups: np.ndarray | None = None
    ) -> "TermMatrix":
        """Weight the square roots of the counts by ``idf`` and L2-normalise each row.

        If ``term_groups`` gives a group id for each term, each group is normalised separately.
        """
        weights = np.sqrt(self.values) * idf[self.terms]
        segment_ids = offsets_to_segment_ids(self.offsets)
        if term_groups is not None:
            segment_ids = (
                segment_ids * (term_groups.max() + 1) + term_groups[self.terms]
            )
        weights /= np.sqrt(np.bincount(segment_ids, weights**2))[segment_ids]
        return TermMatrix(self.offsets, self.terms, weights.astype(np.float32))
