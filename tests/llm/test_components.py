import random

import pytest

from flowsentry.llm import components
from flowsentry.sources.parquet import scratch_tables
from tests.support import make_df


def reference_components(edges):
    neighbours, component_ids = {}, {}
    for src, dst in edges:
        neighbours.setdefault(src, []).append(dst)
        neighbours.setdefault(dst, []).append(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def spark_components(spark, edges, id_type="long"):
    with scratch_tables(spark, "test") as store:
        edges_df = store(make_df(spark, edges, f"a {id_type}, b {id_type}"))
        return dict(components.connected_components(edges_df, store).collect())


@pytest.mark.parametrize("edges_per_share", [10_000, 20])
def test_matches_reference_on_path_star_and_random_graphs(
    spark, monkeypatch, edges_per_share
):
    monkeypatch.setattr(components, "EDGES_PER_SHARE", edges_per_share)
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(9_999, n) for n in range(1_000, 3_000)]
    edges += [tuple(rng.sample(range(-900, -1), 2)) for _ in range(500)]
    rng.shuffle(edges)
    assert spark_components(spark, edges) == reference_components(edges)


def test_ignores_self_loops_nulls_and_duplicate_edges(spark):
    edges = [("b", "c"), ("c", "b"), ("c", "a"), ("d", "d"), ("e", None)]
    assert spark_components(spark, edges, "string") == {"a": "a", "b": "a", "c": "a"}
    assert spark_components(spark, []) == {}
