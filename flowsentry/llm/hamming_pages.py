"""Lookups in one page of a multi-index hash table, on flat arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from flowsentry.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    concat_ranges,
    lengths_to_run_ids,
)

CELL_KEY_COLUMNS = ("segment", "prefix", "entry_share", "probe_share")
MAX_VALUES_PER_CHUNK = 1 << 22


def search_cells(
    batches: Iterator[pa.RecordBatch], slot_bits: int, radius: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Answer the probes of rows that are sorted by ``CELL`` and then by ``item_id``, nulls last.

    Entries have an ``item_id`` and probes have none. One cell's entries are held at a time.
    """
    for _, runs in groupby(_iter_cell_batches(batches), itemgetter(0)):
        entries, page = [], None
        for _, are_probes, rows in runs:
            if not are_probes:
                entries.append(rows)
            elif entries:
                page = page or _Page(pa.concat_batches(entries), slot_bits)
                for first in range(0, len(rows), page.probes_at_once):
                    yield page.nearest(
                        rows.slice(first, page.probes_at_once), radius, k
                    )


def _iter_cell_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, bool, pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name].to_numpy() for name in CELL_KEY_COLUMNS]
        is_probe = batch["item_id"].is_null().to_numpy(zero_copy_only=False)
        for first, end in pairwise(
            [*np.flatnonzero(change_mask(*keys, is_probe)), len(batch)]
        ):
            yield [key[first] for key in keys], is_probe[first], batch[first:end]


def _segment_values(rows: pa.RecordBatch) -> np.ndarray:
    return rows["code"].flatten().to_numpy().reshape(len(rows), -1)


class _Page:
    """Entries whose keys share a ``prefix``, in slots by the ``slot_bits`` that follow it."""

    def __init__(self, entries: pa.RecordBatch, slot_bits: int):
        self.slot_bits = slot_bits
        self.slots = 1 << slot_bits
        self.segment, self.prefix = (
            entries[name][0].as_py() for name in ("segment", "prefix")
        )
        self.ids = entries["item_id"]
        self.codes = _segment_values(entries)
        self.by_slot = _InvertedIndex(
            self.codes[:, self.segment] % self.slots, self.slots
        )
        self.masks_by_weight = _InvertedIndex(
            np.bitwise_count(np.arange(self.slots)), 64
        )
        self.probes_at_once = max(
            MAX_VALUES_PER_CHUNK // (self.codes.size + self.slots), 1
        )

    def nearest(self, probes: pa.RecordBatch, radius: int, k: int) -> pa.RecordBatch:
        """Each probe's best ``k`` entries within its ``bound`` that no earlier step has found."""
        codes = _segment_values(probes)
        probe, entry = self._at_radius(codes[:, self.segment], radius)
        gaps = np.bitwise_count(codes[probe] ^ self.codes[entry])
        distance = gaps.sum(axis=1, dtype=np.int32)
        is_new = gaps.argmin(axis=1) == self.segment
        found = np.flatnonzero(is_new & (distance <= probes["bound"].to_numpy()[probe]))
        found = found[np.lexsort((entry[found], distance[found], probe[found]))]
        counts = np.bincount(probe[found])
        best = found[
            concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
        ]
        columns = [
            probes["code"].take(probe[best]),
            self.ids.take(entry[best]),
            distance[best],
        ]
        return pa.record_batch(columns, ["code", "item_id", "distance"])

    def _at_radius(
        self, keys: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the keys and entries that differ in exactly ``radius`` bits."""
        flips_left = radius - np.bitwise_count((keys >> self.slot_bits) ^ self.prefix)
        probe, masks = self.masks_by_weight.get(flips_left)
        lookup, entry = self.by_slot.get((keys[probe] % self.slots) ^ masks)
        return probe[lookup], entry


class _InvertedIndex:
    """The positions at which each number below ``size`` stands in ``keys``."""

    def __init__(self, keys: np.ndarray, size: int):
        self.positions = np.argsort(keys)
        self.counts = np.bincount(keys, minlength=size)
        self.starts = lengths_to_offsets(self.counts)

    def get(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every hit, its position in ``wanted`` and in ``keys``."""
        counts = self.counts[wanted]
        return (
            lengths_to_run_ids(counts),
            self.positions[concat_ranges(self.starts[wanted], counts)],
        )
