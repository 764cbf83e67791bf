"""A SentencePiece BPE model stored as flat arrays, with vectorised batch encoding and decoding."""

from __future__ import annotations

import heapq
import re
from array import array
from functools import cached_property
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from flowsentry.llm import arrays

SPACE = "▁"
NO_MERGE = np.iinfo(np.int32).max
NUM_CODE_POINTS = 0x110000

# Vectorised merging is quadratic in word length, so longer words use a heap instead.
LONG_WORD_THRESHOLD = 64


def read_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file, rejecting unsupported features that would produce incorrect ids."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    types = ModelProto.SentencePiece
    ids = {
        entry.piece: i
        for i, entry in enumerate(model.pieces)
        if entry.type == types.NORMAL
    }
    used_types = {entry.type for entry in model.pieces}
    unsupported = {
        "a method other than BPE": trainer.model_type != TrainerSpec.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "normalisation rules": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap,
        "its own handling of white space": normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
        or not (normalizer.escape_whitespaces and normalizer.add_dummy_prefix),
        "user-defined or unused pieces": used_types
        & {types.USER_DEFINED, types.UNUSED},
        "pieces that span words": any(SPACE in piece.lstrip(SPACE) for piece in ids),
        "pieces of unknown characters": not set("".join(ids)) <= ids.keys(),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"cannot use {path}: it has {', '.join(found)}")

    surfaces, byte_ids = [], [0] * 256
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:5]))
            byte_ids[surfaces[piece_id][0]] = piece_id
        elif entry.type == types.NORMAL:
            surfaces.append(entry.piece.replace(SPACE, " ").encode())
        else:
            surfaces.append(
                trainer.unk_surface.encode() if entry.type == types.UNKNOWN else b""
            )
    return PieceModel(ids, [entry.score for entry in model.pieces], surfaces, byte_ids)


class PieceModel:
    """BPE lookup tables whose size depends only on the vocabulary.

    Adjacent symbol pairs merge in rank order: the higher the merged piece's score, the lower the
    rank. Equal scores share a rank, and ties go to the leftmost pair.
    """

    def __init__(
        self,
        ids: dict[str, int],
        scores: list[float],
        surfaces: list[bytes],
        byte_ids: list[int],
    ):
        self.size = len(scores)
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        self.is_control = np.array([not surface for surface in surfaces])
        self.starts_word = np.zeros(self.size, bool)
        self.starts_word[
            [piece_id for piece, piece_id in ids.items() if piece[0] == SPACE]
        ] = True
        characters = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self.character_ids = np.full(NUM_CODE_POINTS, -1, np.int32)
        self.character_ids[list(characters)] = list(characters.values())

        neighbours = {
            ids[a] * self.size + ids[b] for piece in ids for a, b in pairwise(piece)
        }
        self.neighbour_keys = pa.array(sorted(neighbours), pa.int64())
        merges = sorted(
            (ids[piece[:split]] * self.size + ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        # The last entry of each table is a sentinel for pairs that cannot be merged.
        self.pair_keys = np.array([key for key, _ in merges] + [self.size**2], np.int64)
        self.pair_pieces = np.array(
            [piece_id for _, piece_id in merges] + [self.size], np.int32
        )
        _, ranks = np.unique(-np.array(scores), return_inverse=True)
        self.ranks = np.append(ranks, NO_MERGE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word in the batch only once."""
        words, text_offsets = _split_words(texts)
        distinct = words.dictionary_encode()
        symbols, word_offsets = self._symbols(distinct.dictionary)
        splits = self._cuts(symbols, word_offsets)
        ids_by_word = _concat_lists(
            self._merged(symbols, np.diff(splits)),
            np.searchsorted(splits, word_offsets),
        )
        return _concat_lists(ids_by_word.take(distinct.indices), text_offsets)

    def decode(self, sequences: pa.Array) -> list[str]:
        """Decode each id sequence, dropping control ids and replacing invalid bytes with U+FFFD."""
        offsets = arrays.list_offsets(sequences)
        ids = sequences.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"piece ids must lie between 0 and {self.size - 1}")
        data, byte_offsets = arrays.to_utf8_buffer(self.surfaces.take(ids))
        is_control = self.is_control[ids]

        def decode_sequence(start: int, end: int) -> str:
            splits = [start, *(start + np.flatnonzero(is_control[start:end])), end]
            segment_offsets = [offset for offset, _ in groupby(byte_offsets[splits])]
            text = "".join(
                _decode_utf8_lenient(data[a:b]) for a, b in pairwise(segment_offsets)
            )
            first_index = start + np.argmin(is_control[start:end]) if text else None
            return text[1:] if text and self.starts_word[ids[first_index]] else text

        return [decode_sequence(start, end) for start, end in pairwise(offsets)]

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one id per character (per byte for unknown characters) and the word offsets."""
        data, offsets = arrays.to_utf8_buffer(pc.replace_substring(words, " ", SPACE))
        is_lead_byte = arrays.is_code_point_start(data)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        ids = self.character_ids[code_points][np.cumsum(is_lead_byte) - 1]
        keep_mask = is_lead_byte | (ids < 0)
        symbols = np.where(ids < 0, self.byte_ids[data], ids)[keep_mask]
        return symbols, arrays.lengths_to_offsets(keep_mask)[offsets]

    def _cuts(self, symbols: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets at word boundaries and between characters never adjacent in a piece.

        The extra splits shorten the segments to merge in text without spaces.
        """
        pairs = np.multiply(symbols[:-1], self.size, dtype=np.int64) + symbols[1:]
        is_split = np.ones(len(symbols) + 1, bool)
        is_split[1:-1] = pc.invert(pc.is_in(pairs, self.neighbour_keys))
        is_split[word_offsets] = True
        return np.flatnonzero(is_split)

    def _pieces_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged piece id for each symbol pair, or ``size`` if there is none."""
        keys = np.multiply(left, self.size, dtype=np.int64) + right
        indices = np.searchsorted(self.pair_keys, keys)
        return self.pair_pieces[np.where(self.pair_keys[indices] == keys, indices, -1)]

    def _merged(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Merge the lowest-rank pair of every word in vectorised passes until no merges remain."""
        word_indices = np.arange(len(lengths))
        merge_ids = np.append(self._pieces_of(symbols[:-1], symbols[1:]), self.size)
        result_indices = [word_indices[:0]]
        result_pieces = [pa.array([], pa.list_(pa.int32()))]
        while len(word_indices):
            offsets = arrays.lengths_to_offsets(lengths)
            merge_ids[offsets[1:] - 1] = self.size
            sort_keys = (self.ranks[merge_ids] << 32) | np.arange(len(merge_ids))
            best_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            is_finished = best_keys >> 32 == NO_MERGE
            is_long = (lengths > LONG_WORD_THRESHOLD) & ~is_finished
            words = arrays.list_array(symbols, offsets)
            heap_merged = map(self._merged_by_heap, words.filter(is_long).to_pylist())
            result_indices += [word_indices[is_finished], word_indices[is_long]]
            result_pieces += [
                words.filter(is_finished),
                pa.array(heap_merged, words.type),
            ]

            is_active = ~(is_finished | is_long)
            pos = best_keys[is_active] & 0xFFFFFFFF
            symbols[pos] = merge_ids[pos]
            keep_mask = np.repeat(is_active, lengths)
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            merge_ids = merge_ids[keep_mask]
            word_indices = word_indices[is_active]
            lengths = lengths[is_active] - 1
            pos += arrays.lengths_to_offsets(lengths)[:-1] - offsets[:-1][is_active]
            adjacent = np.concatenate([pos[pos > 0] - 1, pos[pos < len(symbols) - 1]])
            merge_ids[adjacent] = self._pieces_of(
                symbols[adjacent], symbols[adjacent + 1]
            )
        return pa.concat_arrays(result_pieces).take(
            np.argsort(np.concatenate(result_indices))
        )

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable pair to its rank and piece id, for scalar lookups."""
        pairs = (divmod(key, self.size) for key in self.pair_keys[:-1].tolist())
        ranked_pieces = zip(
            self.ranks[self.pair_pieces].tolist(), self.pair_pieces.tolist()
        )
        return dict(zip(pairs, ranked_pieces))

    def _merged_by_heap(self, word: list[int]) -> list[int]:
        """Apply BPE merges to a single word in ``O(n log n)`` time using a heap.

        Symbols form a circular linked list with a None sentinel. None also marks removed symbols.
        """
        symbols = [*word, None]
        num_nodes = len(word) + 1
        merges = self._merges
        heap = []
        next_pos = array("i", [*range(1, num_nodes), 0])
        prev_pos = array("i", range(-1, len(word)))

        def push_candidate(left: int) -> None:
            if merge := merges.get((symbols[left], symbols[next_pos[left]])):
                heapq.heappush(heap, merge[0] * num_nodes + left)

        for left in range(len(word)):
            push_candidate(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), num_nodes)
            right = next_pos[left]
            merge = merges.get((symbols[left], symbols[right]))
            if merge and merge[0] == rank:
                symbols[left], symbols[right] = merge[1], None
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split before every run of spaces.

    No piece spans these boundaries.
    """
    data, offsets = arrays.to_utf8_buffer(pc.replace_substring(texts, SPACE, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + arrays.lengths_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_word_start = is_space & arrays.change_mask(is_space)
    is_word_start[offsets[:-1][non_empty]] = True
    starts = np.flatnonzero(is_word_start)
    words = arrays.binary_array(data, np.append(starts, len(data)))
    return words, np.searchsorted(starts, offsets)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return arrays.list_array(lists.flatten(), arrays.list_offsets(lists)[offsets])


def _decode_utf8_lenient(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))
