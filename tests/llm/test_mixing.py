import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowsentry.llm import mixing, queries
from tests.llm.corpora import index_by_id, read_stored_rows, split_on_whitespace
from tests.support import make_df, get_physical_plan, collect_sorted

SCHEMA = "doc_id long, text string, source string"


def make_weights_df(spark, weights):
    return make_df(spark, weights.items(), "source string, weight double")


def reference_targets(sizes, weights, total):
    targets, remaining = {}, dict(weights)
    while remaining:
        size_per_weight = (total - sum(targets.values())) / sum(remaining.values())
        capped = [
            source
            for source in remaining
            if remaining[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * size_per_weight for source, weight in remaining.items()
            }
        targets |= {source: 3.0 * sizes[source] for source in capped}
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in capped
        }
    return targets


def test_stored_corpus_mixture_meets_source_targets(spark, medium_tables):
    result = queries.source_mixture(spark, medium_tables)
    assert not re.search(r"Sort \[|Python|Arrow", get_physical_plan(result))
    mixed = index_by_id(result)
    rows_by_source = defaultdict(list)
    for row in read_stored_rows(medium_tables, "documents"):
        assert mixed[row["doc_id"]]["size"] == len(split_on_whitespace(row["text"]))
        rows_by_source[row["source"]].append(mixed[row["doc_id"]])
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in reference_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        rows = rows_by_source[source]
        assert all(row["target"] == pytest.approx(target) for row in rows)
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["taken"] <= 3 * row["size"] for row in rows)
        deviation = abs(sum(row["taken"] for row in rows) - target)
        assert deviation <= max(row["size"] for row in rows) / 2 + 0.5


def test_histogram_sampling_matches_sorted_reference_and_is_monotonic_in_budget(spark):
    source = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 100 == 0, "rare")
    documents = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("").alias("text"), source.alias("source")
    )
    weights = {"hot": 1.0, "rare": 5.0, None: 2.0}
    budgets = (0.1, 0.5, 1.5)
    size = F.col("doc_id") % 97 + 1
    mixture = mixing.plan_mixture(
        documents, make_weights_df(spark, weights), budgets, size=size
    )
    copies = {
        (row.budget, row.doc_id): row.copies for row in mixture.allocation().collect()
    }
    sorted_rows = sorted(mixture.sizes.collect(), key=lambda row: row.draw)
    sizes = Counter()
    for row in sorted_rows:
        sizes[row.source] += row.size
    for budget in budgets:
        targets = reference_targets(sizes, weights, budget * sizes.total())
        assert targets["rare"] == 3 * sizes["rare"]
        cumulative_sizes = Counter()
        for row in sorted_rows:
            full_epochs, remainder = divmod(
                int(targets[row.source] + 0.5), sizes[row.source]
            )
            has_extra_copy = cumulative_sizes[row.source] + row.size / 2 <= remainder
            assert copies[budget, row.doc_id] == full_epochs + has_extra_copy
            cumulative_sizes[row.source] += row.size
    assert all(
        copies[0.1, n] <= copies[0.5, n] <= copies[1.5, n] for n in range(30_000)
    )


def test_edge_case_rows_give_same_mixture_with_and_without_broadcast(
    spark, monkeypatch
):
    rng = random.Random(1)
    sources = ["a", "b", None, "unlisted"]
    rows = [(n, "w " * rng.randint(1, 9), rng.choice(sources)) for n in range(90)]
    rows += [rows[0], (None, "no id", "a"), (90, None, "a"), (91, "", "blank")]
    documents = make_df(spark, rows, SCHEMA).withColumns(
        {"size": F.lit(-1), "threshold": F.lit("x")}
    )
    weights = make_weights_df(
        spark, {"a": 4.0, "b": 1.0, None: 1.0, "blank": 1.0, "absent": 9.0}
    )
    mixture = mixing.plan_mixture(documents, weights)
    mixed = collect_sorted(mixture.apply(documents))
    planned_copies = Counter()
    for row in mixture.allocation().collect():
        planned_copies[row.doc_id] += row.copies
    assert Counter(row[0] for row in mixed) == planned_copies
    assert {row[2:] for row in mixed} == {
        (source, -1, "x") for source in ("a", "b", None)
    }

    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    shuffled = documents.repartition(5)
    assert (
        collect_sorted(mixing.plan_mixture(shuffled, weights).apply(shuffled)) == mixed
    )
    with pytest.raises(ValueError, match="planned for"):
        mixture.apply(documents, budget=2.0)


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    documents = make_df(
        spark, [(0, "", s) for s in ("é", None, "b", "B", "a10", "a2", "b")], SCHEMA
    )
    weights = dict(mixing.assign_round_robin_weights(documents, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a10": 2, "a2": 1, "b": 5, "é": 2, None: 1}


def test_empty_corpus_returns_empty_mixture(spark):
    documents = make_df(spark, [], SCHEMA)
    mixture = mixing.plan_mixture(
        documents, mixing.assign_round_robin_weights(documents, (1,))
    )
    assert mixture.allocation().count() == mixture.apply(documents).count() == 0
