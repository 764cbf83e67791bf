"""A k-nearest-neighbours (k-NN) document quality classifier.

Each text is a bag of terms: hashed words and word shapes (case, digits, symbols, repetition).
Terms are weighted by inverse document frequency (IDF) and projected onto the top singular vectors
of the training examples (latent semantic analysis, Deerwester et al., 1990). The training vectors
are broadcast, and every document is compared with all of them in one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.batches import apply_in_slices
from flowsentry.llm import arrays, frames
from flowsentry.llm.frames import document_id, document_text
from flowsentry.llm.words import Words, window_hashes

# Word shape bit flags. The first six mark the byte classes that the word contains.
LOWER, UPPER, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL, SHORT, REPEATED = (
    1 << n for n in range(8)
)
NUM_WORD_SHAPES = 256
NUM_TERMS = 1024
SHORT_WORD_BYTES = 3
REPEAT_WINDOW = 4
BLOCK_ROWS = 64

_BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
_BYTE_CLASSES[[*b" \t\n\v\f\r", *range(0x80, 0x100)]] = 0
_BYTE_CLASSES[ord("a") : ord("z") + 1] = LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = DIGIT
_BYTE_CLASSES[list(b".,;:'\"()-")] = PUNCTUATION
_BYTE_CLASSES[list(b"!?")] = EXCLAMATION


@dataclass(frozen=True)
class KnnModel:
    """A fitted k-NN model.

    ``projection`` maps term weights into the space of the L2-normalised training ``vectors``.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    seed: int = 42,
) -> KnnModel:
    """Fit a model on documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Document frequencies are computed over the whole corpus. Training uses a seeded sample of at
    most ``max_examples`` labelled documents, which bounds model size and training memory (about
    20 kB per example). Non-binary labels, conflicting labels and texts without words are ignored.
    """
    counts, train_labels = _sample_training_examples(
        documents, labels, max_examples, seed
    )
    idf = _compute_idf(documents)
    tfidf = _l2_normalise_rows(np.sqrt(counts) * idf)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    components = eigenvectors[:, ::-1][:, : min(dimensions, len(train_labels))].astype(
        np.float32
    )
    return KnnModel(
        idf[:, None] * components, _l2_normalise_rows(tfidf @ components), train_labels
    )


def score(documents: DataFrame, model: KnnModel, neighbours: int = 15) -> DataFrame:
    """Add ``score``: the cosine-weighted fraction of nearest neighbours with label 1.

    The score depends only on the text. Examples tied with the k-th neighbour are included. Texts
    without words score 0. Other texts score 0.5 if no example is similar or the model is empty.
    """
    if neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def kernel(texts: pa.Array) -> tuple:
        local_model = KnnModel(**broadcast_model.value)
        counts = count_terms(texts)
        scores = apply_in_slices(
            lambda block: _predict_knn(block, local_model, neighbours),
            counts,
            BLOCK_ROWS,
        )
        return (np.where(counts.any(axis=1), scores, 0.0),)

    return frames.with_struct_fields(
        documents, frames.apply_kernel(kernel, [document_text()], "score double")
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_TERMS`` term counts per text: word shapes first, then hashed words."""
    words = Words(texts)
    hashes = words.hashes()
    shapes = np.bitwise_or.reduceat(_BYTE_CLASSES[words.data], words.starts)
    shapes[words.ends - words.starts <= SHORT_WORD_BYTES] |= SHORT
    shapes[_find_repeated_windows(words, hashes)] |= REPEATED
    buckets = NUM_WORD_SHAPES + (hashes % np.uint64(NUM_TERMS - NUM_WORD_SHAPES)).view(
        np.int64
    )
    indices = np.concatenate(
        [words.text_of * NUM_TERMS + terms for terms in (shapes, buckets)]
    )
    counts = np.bincount(indices, minlength=len(texts) * NUM_TERMS)
    return counts.reshape(-1, NUM_TERMS).astype(np.float32)


def _find_repeated_windows(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return the start indices of word n-grams that occur more than once in the same text."""
    starts = words.window_starts(REPEAT_WINDOW)
    keys = (window_hashes(hashes, REPEAT_WINDOW).view(np.int64) + words.text_of)[starts]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~arrays.change_mask(keys[order]))
    return starts[order[np.concatenate([duplicates - 1, duplicates])]]


def _l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _predict_knn(counts: np.ndarray, model: KnnModel, neighbours: int) -> np.ndarray:
    default_scores = np.full(len(counts), 0.5)
    if not len(model.labels):
        return default_scores
    cosines = _l2_normalise_rows(np.sqrt(counts) @ model.projection) @ model.vectors.T
    kth = -min(neighbours, len(model.labels))
    cutoff = np.maximum(
        np.partition(cosines, kth, axis=1)[:, [kth]], np.finfo(np.float32).tiny
    )
    text_idx, example_idx = np.divmod(
        np.flatnonzero(cosines >= cutoff), len(model.labels)
    )
    weights = cosines[text_idx, example_idx]
    total_weight = np.bincount(text_idx, weights, len(counts))
    positive_weight = np.bincount(
        text_idx, weights * model.labels[example_idx], len(counts)
    )
    return np.divide(
        positive_weight, total_weight, out=default_scores, where=total_weight > 0
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return training term counts and labels, sampling by id to avoid shuffling text."""
    grouped_labels = labels.where(F.col("label").isin(0, 1)).groupBy(document_id())
    consistent_df = grouped_labels.agg(F.avg("label").alias("label")).where(
        "label IN (0, 1)"
    )
    matched_df = consistent_df.join(
        documents.select(document_id()), "doc_id", "left_semi"
    )
    sample_df = matched_df.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        limit
    )
    texts_df = documents.select(document_id(), "text").join(
        F.broadcast(sample_df), "doc_id"
    )

    def kernel(texts: pa.Array, ids: pa.Array, batch_labels: pa.Array) -> tuple:
        return ids, batch_labels, [row.tobytes() for row in count_terms(texts)]

    inputs = [document_text(), document_id(), F.col("label")]
    counts_df = frames.flat_map_kernel(
        texts_df, kernel, inputs, "doc_id long, label double, counts binary"
    )
    deduplicated_df = counts_df.groupBy("doc_id", "label").agg(
        F.max("counts").alias("counts")
    )
    examples = deduplicated_df.toArrow().sort_by("doc_id")
    counts = np.frombuffer(
        b"".join(examples["counts"].to_pylist()), np.float32
    ).reshape(-1, NUM_TERMS)
    has_words = counts.any(axis=1)
    return counts[has_words], examples["label"].to_numpy()[has_words]


def _compute_idf(documents: DataFrame) -> np.ndarray:
    def kernel(texts: pa.Array) -> tuple:
        doc_frequencies = np.count_nonzero(count_terms(texts), axis=0)
        return np.arange(NUM_TERMS), doc_frequencies, np.full(NUM_TERMS, len(texts))

    schema = "term long, holders long, texts long"
    partial_counts_df = frames.flat_map_kernel(
        documents, kernel, [document_text()], schema
    )
    smoothed_idf = F.log((F.sum("texts") + 1) / (F.sum("holders") + 1)) + 1
    idf = np.ones(NUM_TERMS, np.float32)
    for term, value in partial_counts_df.groupBy("term").agg(smoothed_idf).collect():
        idf[term] = value
    return idf
