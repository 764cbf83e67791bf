"""Token counts per section or field, computed by tokenizing each document once.

Tokens can cross section boundaries, so encoding sections separately would not match the tokens a
model sees. Instead, token character spans are joined to section spans, and an attribution rule
assigns each token that overlaps multiple sections. This needs a single scan and no shuffle.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm import arrays
from flowsentry.llm.frames import apply_kernel, with_struct_fields

# A token that overlaps multiple sections is assigned to the one containing its first character,
# its last character, or the most characters (ties go to the earlier section).
ATTRIBUTION_RULES = ("first", "last", "majority")

# Patterns whose matches cover the whole text. Each section includes its trailing whitespace.
LINE = r"[^\n]*+\n|[^\n]++"
SENTENCE = r"(?s)(?=.).*?(?:[.!?]\s++|\n\s*+|\z)"

# GPT-2 pre-tokenization pattern, applied before the BPE merges.
GPT2_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Backtracking over a million whitespace characters overflows the tokenizer's stack. It splits
# before the last character of such a run anyway, so pre-split long texts at that position.
_LONG_TEXT_THRESHOLD = 500_000
_LONG_WHITESPACE_END = re.compile(
    r"(?<=[^\S\x1c-\x1f]{64})(?=[^\S\x1c-\x1f][\S\x1c-\x1f])"
)

_FIELDS = """n_tokens long, n_crossing long,
    sections array<struct<start: long, end: long, n_tokens: long>>"""


class ByteTokenizer:
    """Byte-level BPE tokenizer. Ranks are read from a ``.tiktoken`` file and shipped with tasks."""

    def __init__(self, path: str, split: str = GPT2_SPLIT):
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._split = split
        self._characters = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._starts_inside = np.zeros(len(self._characters), bool)
        for token, rank in self._ranks.items():
            is_lead_byte = [byte & 0xC0 != 0x80 for byte in token]
            self._characters[rank], self._starts_inside[rank] = sum(
                is_lead_byte
            ), is_lead_byte[:1] == [False]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=self._split, mergeable_ranks=self._ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        parts = (
            _LONG_WHITESPACE_END.split(text)
            if len(text) > _LONG_TEXT_THRESHOLD
            else [text]
        )
        return np.concatenate([self._encoding.encode_to_numpy(part) for part in parts])

    def spans(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points, widened to whole characters."""
        bounds = arrays.lengths_to_offsets(self._characters[token_ids])
        return bounds[:-1] - self._starts_inside[token_ids], bounds[1:]


def split_into_sections(text: Column | str, pattern: str = SENTENCE) -> Column:
    """Split text into the matches of ``pattern``, which must cover the whole text."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def columns_to_sections(columns: Sequence[str], separator: str = "\n\n") -> Column:
    """Build one section per column, appending ``separator`` to all but the last.

    A null value is treated as an empty section.
    """
    *leading, last = (F.col(name).cast("string") for name in columns)
    return F.array(*(F.concat(field, F.lit(separator)) for field in leading), last)


def count_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer: ByteTokenizer,
    rule: str = "majority",
) -> DataFrame:
    """Encode each row's ``sections`` (a string array) as one text and count tokens per section.

    Adds ``n_tokens``, ``n_crossing`` (tokens that overlap multiple sections) and ``sections``,
    which holds each section's ``start`` and ``end`` in code points and its ``n_tokens``. Section
    counts sum to the total. Null or empty sections get no tokens, and a null array has no sections.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}")

    def kernel(batch: pa.Array) -> tuple:
        bounds = arrays.list_offsets(batch)
        data, byte_offsets = arrays.to_utf8_buffer(batch.flatten())
        offsets = byte_offsets - np.flatnonzero(
            ~arrays.is_code_point_start(data)
        ).searchsorted(byte_offsets)
        texts = arrays.binary_array(data, byte_offsets[bounds]).cast(pa.large_string())
        token_ids = np.concatenate(
            [tokenizer.encode(text) for text in texts.to_pylist()]
        )
        section_idx, crossing = _assign_tokens_to_sections(
            *tokenizer.spans(token_ids), offsets, rule
        )
        counts = np.bincount(section_idx, minlength=bounds[-1])
        crossing_counts = np.bincount(section_idx[crossing], minlength=bounds[-1])
        doc_starts = np.repeat(offsets[bounds[:-1]], np.diff(bounds))
        spans = pa.StructArray.from_arrays(
            [offsets[:-1] - doc_starts, offsets[1:] - doc_starts, counts],
            ["start", "end", "n_tokens"],
        )
        totals = (
            np.diff(arrays.lengths_to_offsets(c)[bounds])
            for c in (counts, crossing_counts)
        )
        return *totals, arrays.list_array(spans, bounds)

    utf8_sections = F.transform(sections, lambda section: F.make_valid_utf8(section))
    return with_struct_fields(documents, apply_kernel(kernel, [utf8_sections], _FIELDS))


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, section_offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of tokens that cross a section boundary."""
    first, last = (
        np.searchsorted(section_offsets, pos, "right") - 1 for pos in (starts, ends - 1)
    )
    crossing = np.flatnonzero(first != last)
    if rule != "majority":
        return first if rule == "first" else last, crossing
    n_sections = last[crossing] - first[crossing] + 1
    token_idx = np.repeat(crossing, n_sections)
    section_idx = arrays.concat_ranges(first[crossing], n_sections)
    overlap = np.minimum(ends[token_idx], section_offsets[section_idx + 1])
    overlap -= np.maximum(starts[token_idx], section_offsets[section_idx])
    by_overlap = np.lexsort((section_idx, -overlap, token_idx))
    first[crossing] = section_idx[
        by_overlap[arrays.lengths_to_offsets(n_sections)[:-1]]
    ]
    return first, crossing
