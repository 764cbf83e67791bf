"""Shingle sets of texts and their sketches, computed on flat arrays inside a task."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsentry.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    list_array,
    concat_ranges,
    lengths_to_run_ids,
    splitmix64,
)
from flowsentry.llm.words import Words, window_hashes

PARITY_WORDS = 16


class ShingleSets:
    """Each text's distinct word shingles as sorted 64-bit hashes, with A-Z in lower case.

    A text with too few words has them all as its one shingle; one without words has none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(pc.ascii_lower(texts))
        hashes = words.hashes()
        counts = np.maximum(
            words.counts - shingle_words + 1, np.minimum(words.counts, 1)
        )
        shingles = window_hashes(hashes, shingle_words)[
            concat_ranges(words.bounds[:-1], counts)
        ]
        bounds = lengths_to_offsets(counts)
        for width in range(1, shingle_words):
            short = np.flatnonzero(words.counts == width)
            whole = hashes[concat_ranges(words.bounds[short], words.counts[short])]
            shingles[bounds[short]] = window_hashes(whole, width)[::width]
        for start, end in pairwise(bounds):
            shingles[start:end].sort()
        text_of = lengths_to_run_ids(counts)
        distinct = change_mask(text_of, shingles)
        self.shingles = shingles[distinct]
        self.text_of = text_of[distinct]
        self.sizes = np.bincount(self.text_of, minlength=len(texts))

    def as_lists(self) -> pa.Array:
        return list_array(self.shingles.view(np.int64), lengths_to_offsets(self.sizes))

    def digests(self) -> list[bytes]:
        """128 bits that identify each set."""
        sets = (
            self.shingles[start:end]
            for start, end in pairwise(lengths_to_offsets(self.sizes))
        )
        return [hashlib.sha256(shingles).digest()[:16] for shingles in sets]

    def parities(self) -> pa.Array:
        """Bitmaps in which each shingle flips one bit.

        Two sets differ in at least as many shingles as their bitmaps do in bits (Sandes, Teodoro
        and Melo, 2020, "Bitmap filter").
        """
        bits = 64 * PARITY_WORDS
        cells = self.text_of * bits + (self.shingles % np.uint64(bits)).view(np.int64)
        flips = np.bincount(cells, minlength=len(self.sizes) * bits)
        return _matrix_to_list_array(
            np.packbits(flips & 1).view(np.uint64).reshape(-1, PARITY_WORDS)
        )

    def signatures(self, bins: int) -> np.ndarray:
        """One-permutation MinHash: the least hash in each of ``bins`` parts of the hash range.

        An empty bin copies the first filled one along a random order that depends on the bin
        alone (Shrivastava, 2017, "Optimal densification for fast and accurate minwise hashing").
        """
        bin_of = ((self.shingles >> np.uint64(32)).view(np.int64) * bins) >> 32
        least = np.flatnonzero(change_mask(self.text_of, bin_of))
        cells = self.text_of[least], bin_of[least]
        signatures = np.zeros((len(self.sizes), bins), np.uint64)
        filled = np.zeros(signatures.shape, bool)
        signatures[cells], filled[cells] = self.shingles[least], True

        text, empty = np.nonzero(~filled & (self.sizes > 0)[:, None])
        attempt = 0
        while len(text):
            at_once = min(signatures.size // len(text), attempt + 1)
            donors = _pick_donor_bins(
                empty, np.arange(attempt, attempt + at_once), bins
            )
            usable = filled[text[:, None], donors]
            found = usable.any(axis=1)
            donor = donors[found, usable[found].argmax(axis=1)]
            signatures[text[found], empty[found]] = signatures[text[found], donor]
            text = text[~found]
            empty = empty[~found]
            attempt = attempt + at_once
        return signatures

    def buckets(self, bands: int, band_rows: int) -> pa.Array:
        """One hash per band of the signature. Similar sets are likely to share one."""
        keys = np.arange(bands, dtype=np.uint64)
        for row in np.split(self.signatures(bands * band_rows), band_rows, axis=1):
            keys = splitmix64(keys) + row
        return _matrix_to_list_array(keys)


def _pick_donor_bins(
    empty_bins: np.ndarray, attempts: np.ndarray, bins: int
) -> np.ndarray:
    pairs = ((empty_bins[:, None] + 1) << 32) + attempts
    return (splitmix64(pairs.view(np.uint64)) % np.uint64(bins)).view(np.int64)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
