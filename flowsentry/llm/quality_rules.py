"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

The metrics follow Rae et al. (2021), "Scaling Language Models: Methods, Analysis & Insights from
Training Gopher". They use built-in expressions, so a corpus is evaluated in one scan, with no
shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import let, with_struct_fields
from flowsentry.llm.words import WORD, normalise_whitespace

REPEAT_WINDOW = 5
SYMBOL = r"[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from have not or but
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que pour est dans qui par au sur pas avec il
    el y los se las del por con no una su para al es lo como
""".split()

# Ratio metrics available to thresholds, as (numerator, denominator) count names.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(dict.fromkeys(name for pair in RATIOS.values() for name in pair))


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a metric in ``COUNTS`` or ``RATIOS``.

    Applies only to texts with at least ``from_words`` words.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(f"unknown measure {self.measure!r}")

    def broken_by(self, counts: Column) -> Column:
        """Check whether the metric is out of bounds. A zero denominator is never a violation."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        out_of_bounds = (value < F.lit(self.least)) | (value > F.lit(self.most))
        return out_of_bounds & (counts["n_words"] >= self.from_words)


# Minimum requirements for training text, regardless of language or genre.
BASE_THRESHOLDS = (
    Threshold("n_words", least=10),
    Threshold("repeated_word_share", most=0.2),
)
PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=2.5, most=12),
    Threshold("symbols_per_word", most=0.1),
    Threshold("capital_share", most=0.5),
    Threshold("letterless_word_share", most=0.4),
    Threshold("stop_word_share", least=0.04, from_words=50),
    Threshold("duplicate_line_share", most=0.4),
    Threshold("bullet_line_share", most=0.9),
    Threshold("ellipsis_line_share", most=0.3, from_words=50),
)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` columns, a ``failed`` array of metric names and a ``kept`` flag.

    Each row is evaluated independently. Null or blank text has zero counts, and bounds are
    inclusive. Lines are split on ``\\n`` and counted only if they contain a word.
    """
    return with_struct_fields(
        documents, _evaluate_text(F.col("text"), thresholds, stop_words)
    )


def keep_good(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, without adding columns."""
    return documents.where(
        _evaluate_text(F.col("text"), thresholds, stop_words)["kept"]
    )


def _evaluate_text(
    text: Column, thresholds: Sequence[Threshold], stop_words: Sequence[str]
) -> Column:
    def check_thresholds(counts: Column) -> Column:
        violations = (
            F.when(rule.broken_by(counts), rule.measure) for rule in thresholds
        )
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        count_cols = (counts[name].alias(name) for name in COUNTS)
        return F.struct(
            *count_cols, failed.alias("failed"), (F.size(failed) == 0).alias("kept")
        )

    def compute_counts(normalised: Column) -> Column:
        words = F.array_remove(F.split(normalised, " "), "")
        lines = F.filter(
            F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD)
        )
        parts = F.struct(words.alias("words"), lines.alias("lines"))
        return let(
            parts,
            lambda x: _compute_text_counts(
                normalised, x["words"], x["lines"], stop_words
            ),
        )

    return let(let(normalise_whitespace(text), compute_counts), check_thresholds)


def _compute_text_counts(
    normalised: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(F.concat(F.lit(" "), normalised), F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(normalised) - F.greatest(F.size(words) - 1, F.lit(0)),
        "n_symbols": count_matches(SYMBOL),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(r" [^ \p{L}]++(?![^ ])"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦▪]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*\z"),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of size ``REPEAT_WINDOW`` that repeat within the text."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(sorted_ngrams, i + step)["words"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(F.lit(REPEAT_WINDOW), start - F.get(sorted_starts, i - 1))

        return F.aggregate(
            F.transform(sorted_starts, count_new_words),
            F.lit(0),
            lambda acc, n: acc + n,
        )

    # If all hashes are distinct, no n-gram repeats, so most texts skip the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    repeated_starts = let(
        F.sort_array(F.transform(starts, build_ngram_struct)), find_repeated_starts
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(let(repeated_starts, count_covered_words))
    )
