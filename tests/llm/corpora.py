"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ter", "ron"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  spaces   around\tand\nbetween  ",
    "non\u00a0breaking\u2003spaces\u0085stay inside words",
    "Größe ÉTÉ niño 日本語 😀 \U0010ffff \x00 nul",
    "x" * 20_000,
    "again " * 3_000,
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, vocabulary: int = 1_000_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    sentences = (
        " ".join(random_word() for _ in range(rng.randint(6, 14)))
        for _ in range(n_sentences)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ".\n"]) for sentence in sentences
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1), vocabulary=5
        )
    return edited


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a corpus DataFrame with sequential document IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_stored_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
