"""Word splitting and hashing for Spark and NumPy. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsentry.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_run_ids,
    splitmix64,
    to_utf8_buffer,
)

WORD = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def normalise_whitespace(text: Column) -> Column:
    """Trim the text and collapse whitespace to single spaces. Null becomes an empty string."""
    pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), pattern, " "))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


class Words:
    """Words in a batch of texts, indexed across the batch, as byte ranges of one UTF-8 buffer."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_utf8_buffer(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = lengths_to_run_ids(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, read in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return splitmix64(chunks + bytes_left.view(np.uint64) * _GOLDEN_RATIO)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        starts = self.starts[word_idx] + 8 * concat_ranges(
            np.ones_like(extra_chunks), extra_chunks
        )
        extra_hashes = hash_chunks(starts, self.ends[word_idx] - starts)
        hashes[long_words] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return splitmix64(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word window starting at each word, ignoring text boundaries."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO
        combined[:-offset] += hashes[offset:]
    return splitmix64(combined)
