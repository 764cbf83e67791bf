"""Cross-document substring deduplication using seed-and-extend matching.

1. Select anchors with winnowing (Schleimer, Wilkerson and Aiken, 2003). Anchors are word n-grams
   chosen by content, so two occurrences of any minimum-length passage select the same one.
2. Join on the anchors to link each occurrence (a seed) to the anchor's first occurrence. The
   number of seeds is linear in the number of occurrences rather than quadratic.
3. Merge seeds that are contiguous in both documents into a single match.
4. Extend each match in both directions, one word at a time. Extension windows are compared across
   all documents, since the passage may continue in an earlier document other than the source.
5. Merge matches and their extensions into maximal repeats of at least the minimum length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm import arrays, frames
from flowsentry.llm.frames import Materialiser, document_id, document_text
from flowsentry.llm.words import Words, window_hashes
from flowsentry.sources.parquet import materialize, scratch_tables

MIN_WORDS = 13


@dataclass(frozen=True)
class _WindowLengths:
    """Window lengths in words. Anchors span half a passage so consecutive ones leave no gaps."""

    passage: int

    @property
    def anchor(self) -> int:
        return self.passage // 2 + 1

    @property
    def reach(self) -> int:
        """Maximum number of words a minimum-length passage can extend beyond its anchor."""
        return self.passage - self.anchor


def find_maximal_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find passages of at least ``min_words`` that also occur in a document with a smaller id.

    Each row means that the zero-based word range [``start``, ``end``) of ``doc_id`` matches the
    words starting at ``source_start`` in ``source_id``. Repeats with different sources may overlap.
    Together they cover exactly the windows of ``min_words`` that occur in an earlier document.

    An id identifies one text, so rows sharing an id are not duplicates of each other. Rows with a
    null id are ignored. Words are compared by 64-bit hashes, and passages by at least 128 bits.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    lengths = _WindowLengths(min_words)
    texts = documents.select(document_id(), "text").where("doc_id IS NOT NULL")
    with scratch_tables(documents.sparkSession, "substrings") as store:
        seeds = _with_first_occurrence(
            _select_anchors(texts, lengths), ["anchor"], store
        )
        matches = store(
            _merged(seeds.withColumn("end", F.col("start") + lengths.anchor))
        )
        windows = store(_build_extension_windows(texts, matches, lengths))
        extensions = _with_first_occurrence(windows, ["passage", "check"], store)
        extensions = extensions.withColumn("end", F.col("start") + min_words)
        repeats = matches.where(F.col("end") - F.col("start") >= min_words).unionByName(
            extensions
        )
        return materialize(_merged(repeats.where("source_id < doc_id")))


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove the passages found by ``find_maximal_repeats`` from ``text``.

    Adds ``n_words`` (the original word count) and ``n_removed``. Each word is removed with its
    trailing whitespace; everything else, including null text, is unchanged. Repeats are detected
    on the original input, so a passage is always kept in its earliest document unless parts of it
    match an even earlier one. Rows sharing an id have the same word positions removed.
    """
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    repeats = find_maximal_repeats(documents, min_words).groupBy("doc_id").agg(spans)
    joined, repeats_col = frames.left_join_as_struct(
        documents, repeats, doc_id=F.col("doc_id")
    )
    inputs = [F.make_valid_utf8("text"), F.col(repeats_col)["spans"]]
    result = frames.apply_kernel(
        _remove_spans, inputs, "text string, n_words long, n_removed long"
    )
    return frames.with_struct_fields(joined, result).drop(repeats_col)


def _select_anchors(texts: DataFrame, lengths: _WindowLengths) -> DataFrame:
    """Select the leftmost minimum-hash anchor in every passage-length window."""

    def winnow(batch: pa.Array, doc_ids: pa.Array) -> tuple:
        words = Words(batch)
        hashes = window_hashes(words.hashes(), lengths.anchor)
        min_hashes = hashes.copy()
        offsets = np.zeros(len(words), np.int32)
        for offset in range(1, lengths.reach + 1):
            is_smaller = hashes[offset:] < min_hashes[:-offset]
            np.maximum(
                offsets[:-offset], is_smaller * np.int32(offset), out=offsets[:-offset]
            )
            np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
        windows = words.window_starts(lengths.passage)
        selected = windows + offsets[windows]
        selected = selected[arrays.change_mask(selected)]
        return *_locate_words(words, doc_ids, selected), hashes[selected].view(np.int64)

    schema = "doc_id long, start int, anchor long"
    return frames.flat_map_kernel(
        texts, winnow, [document_text(), document_id()], schema
    )


def _locate_words(
    words: Words, doc_ids: pa.Array, word_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    text_idx = words.text_of[word_idx]
    return doc_ids.take(text_idx), (word_idx - words.bounds[text_idx]).astype(np.int32)


def _with_first_occurrence(
    occurrences: DataFrame, keys: list[str], store: Materialiser
) -> DataFrame:
    """Link later occurrences of each key shared by multiple documents to its first occurrence.

    Aggregates are materialised before the joins so that Spark can split skewed keys.
    """
    sources = occurrences.groupBy(*keys).agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    sources = store(sources.where("source_id < last_id").drop("last_id"))
    shared = store(occurrences.join(sources, keys))
    in_source = shared.where("doc_id = source_id").groupBy(*keys)
    linked = shared.join(
        store(in_source.agg(F.min("start").alias("source_start"))), keys
    )
    return linked.where("doc_id != source_id OR start != source_start").drop(*keys)


def _merged(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches with the same document, source and relative offset."""
    shift = F.col("source_start") - F.col("start")
    alignment_keys = ["doc_id", "source_id", "shift"]
    window = Window.partitionBy(*alignment_keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.repartition("doc_id")
        .withColumn("shift", shift)
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*alignment_keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr(
            "doc_id", "start", "end", "source_id", "start + shift AS source_start"
        )
    )


def _build_extension_windows(
    texts: DataFrame, matches: DataFrame, lengths: _WindowLengths
) -> DataFrame:
    """Hash the windows extending 1, 2, ... words past either end of a match, in both documents.

    A window that extends further than ``lengths.reach`` has an anchor outside the match, so it
    belongs to another match.
    """
    sides = "array(struct(doc_id, start), struct(source_id AS doc_id, source_start AS start))"
    spans = matches.selectExpr("end - start AS length", f"inline({sides})")
    left_start = F.col("start") - lengths.reach
    right_start = F.col("start") + F.col("length") + 1 - lengths.passage
    ranges = spans.select(
        "doc_id", F.explode(F.array(left_start, right_start)).alias("first")
    )
    ranges_by_doc = ranges.groupBy("doc_id").agg(F.collect_set("first").alias("firsts"))

    def hash_windows(
        batch: pa.Array, doc_ids: pa.Array, range_starts: pa.Array
    ) -> tuple:
        words = Words(batch)
        starts = range_starts.flatten().to_numpy()
        in_range = _mask_words_in_spans(
            words, range_starts, starts, starts + lengths.reach
        )
        windows = words.window_starts(lengths.passage)
        selected = windows[in_range[windows]]
        hashes = words.hashes()
        hash_pair = (
            window_hashes(h, lengths.passage)
            for h in (hashes, arrays.splitmix64(hashes))
        )
        return *_locate_words(words, doc_ids, selected), *(
            h[selected].view(np.int64) for h in hash_pair
        )

    inputs = [document_text(), document_id(), F.col("firsts")]
    schema = "doc_id long, start int, passage long, check long"
    return frames.flat_map_kernel(
        texts.join(ranges_by_doc, "doc_id"), hash_windows, inputs, schema
    )


def _mask_words_in_spans(
    words: Words, spans: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of words in their text's ``spans``, given as flat ``starts`` and ``ends``."""
    text_idx = arrays.lengths_to_run_ids(np.diff(arrays.list_offsets(spans)))
    bounds = (
        words.bounds[text_idx] + np.clip(pos, 0, words.counts[text_idx])
        for pos in (starts, ends)
    )
    return arrays.interval_mask(len(words), *bounds)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    words = Words(texts)
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    removed = np.flatnonzero(_mask_words_in_spans(words, spans, starts, ends))
    text_idx = words.text_of[removed]
    byte_starts = words.starts[removed]
    next_starts = np.append(words.starts, len(words.data))[removed + 1]
    sizes = np.minimum(next_starts, words.byte_bounds[text_idx + 1]) - byte_starts
    n_removed = np.bincount(text_idx, minlength=len(texts))
    out_bounds = (
        words.byte_bounds
        - arrays.lengths_to_offsets(sizes)[arrays.lengths_to_offsets(n_removed)]
    )
    out_bytes = np.delete(words.data, arrays.concat_ranges(byte_starts, sizes))
    row_idx = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return (
        arrays.binary_array(out_bytes, out_bounds).take(row_idx),
        words.counts,
        n_removed,
    )
