"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Alphabets are lookup tables marking which UTF-8 bytes belong to a word. All include every non-ASCII character.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """A tokenized batch of texts, stored in ``data`` with a newline after each text.

    Text ``i`` starts at byte ``offsets[i]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        with_separators = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        return with_separators.take(np.arange(0, len(with_separators), 2))

    def locate(
        self, start_word: np.ndarray, end_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end code point offsets of each span ``start_word:end_word``."""
        text_indices = np.searchsorted(self.bounds, start_word, side="right") - 1
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.offsets[text_indices],
                self.starts[start_word],
                self.ends[end_word - 1],
            )
        )
        return text_indices, starts - text_starts, ends - text_starts


def split_words(texts: pa.Array, alphabet: bytes, lower: bool = True) -> Words:
    """Tokenize non-null texts into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII letters only."""
    texts = pc.ascii_lower(texts) if lower else texts
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = counts_to_bounds(pc.binary_length(terminated).to_numpy())
    data = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1])
    is_word_byte = np.frombuffer(data.tobytes().translate(alphabet), bool)
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span, reading all of its bytes in 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    spans, block_indices = expand_group_indices((lengths[long_spans] - 1) // 8)
    spans = long_spans[spans]
    block_offsets = 8 * (block_indices + 1)
    tail_blocks = (
        blocks[starts[spans] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - block_offsets, 8)]
    )
    np.add.at(hashes, spans, mix64(tail_blocks ^ mix64(block_offsets)))
    return hashes + lengths.astype(np.uint64) * _GAMMA


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash of every complete sliding window ``hashes[i:i + width]``."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, width):
        combined *= _GAMMA
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined).view(np.int64)


def shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each word span. Spans shorter than ``width`` form one shingle."""
    shingles = ngram_hashes(hashes, width)
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end - start >= width:
            yield sorted_distinct(shingles[start : end - width + 1])
        else:
            yield ngram_hashes(hashes[start:end], max(end - start, 1))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Avoids ``np.unique``, which takes a much slower path unless counts are requested."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def counts_to_bounds(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of contiguous groups to their start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_bounds(counts)[groups]
