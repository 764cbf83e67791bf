import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.llm import hamming_search, queries
from flowsentry.llm.hamming_pages import CELL_KEY_COLUMNS
from flowsentry.session import overridden
from flowsentry.sources.parquet import materialize
from tests.llm.corpora import read_stored_rows
from tests.support import make_df, collect_sorted

CODES_SCHEMA = "id long, code binary"


def brute_force_nearest(query_rows, items, k):
    width = max(len(code) for _, code in query_rows + items)
    neighbours = []

    def to_int(code):
        return int.from_bytes(code.ljust(width, b"\0"))

    for query_id, query in query_rows:
        ranked = sorted(
            {
                ((to_int(query) ^ to_int(code)).bit_count(), item_id)
                for item_id, code in items
            }
        )
        neighbours += [
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbours, key=repr)


def assert_search_matches_brute_force(spark, width, k):
    rng = random.Random(width)
    base_code = rng.getrandbits(8 * width)
    nearby_codes = [
        base_code ^ (1 << rng.randrange(8 * width)) ^ (1 << rng.randrange(8))
        for _ in range(100)
    ]
    codes = (
        [base_code] * 150
        + nearby_codes
        + [rng.getrandbits(8 * width) for _ in range(200)]
    )
    rng.shuffle(codes)
    items = [(item_id, code.to_bytes(width)) for item_id, code in enumerate(codes)]
    query_rows = items[::15] + [(-1, rng.randbytes(width))]
    result = hamming_search.find_nearest_neighbours(
        make_df(spark, query_rows, CODES_SCHEMA), make_df(spark, items, CODES_SCHEMA), k
    )
    assert collect_sorted(result) == brute_force_nearest(query_rows, items, k)


@pytest.mark.parametrize("width, k", [(1, 3), (5, 1), (16, 7)])
def test_search_matches_brute_force_across_code_widths(spark, width, k):
    assert_search_matches_brute_force(spark, width, k)


def test_small_page_partition_and_batch_sizes_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SLOT_BITS", 3)
    monkeypatch.setattr(hamming_search, "ROWS_PER_SHARE", 4)
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_search_matches_brute_force(spark, width=3, k=5)


def test_skewed_page_is_partitioned_into_small_cells(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "ROWS_PER_SHARE", 100)
    page = spark.range(1_000).selectExpr(
        "array(id) AS code", "0 AS segment", "0L AS prefix", "id"
    )
    entries = page.withColumnRenamed("id", "item_id")
    probes = page.where("id < 300").withColumnRenamed("id", "bound")
    cells = hamming_search._partition_into_cells(entries, probes, materialize).groupBy(
        *CELL_KEY_COLUMNS
    )
    sizes = [
        row[-2:] for row in cells.agg(F.count("item_id"), F.count("bound")).collect()
    ]
    assert len(sizes) == 10 * 3 and max(map(max, sizes)) < 150
    assert sum(n_entries * n_probes for n_entries, n_probes in sizes) == 1_000 * 300


def test_finds_item_at_maximum_hamming_distance(spark):
    queries_df = make_df(spark, [(1, b"\x00")], CODES_SCHEMA)
    items_df = make_df(spark, [(2, b"\xff")], CODES_SCHEMA)
    assert collect_sorted(
        hamming_search.find_nearest_neighbours(queries_df, items_df, k=1)
    ) == [(1, 1, 2, 8)]


def test_handles_edge_case_rows_and_fewer_than_k_items(spark):
    valid_rows = [(1, b"\xff\xff"), (2, b"\x00\x00"), (3, b"\x0f")]
    df = make_df(
        spark,
        [*valid_rows, valid_rows[0], (4, None), (5, b""), (None, b"\x01\x01")],
        CODES_SCHEMA,
    )
    df = df.withColumn("distance", F.lit("ignored"))
    result = hamming_search.find_nearest_neighbours(df, df)
    assert collect_sorted(result) == brute_force_nearest(valid_rows, valid_rows, 10)
    assert hamming_search.find_nearest_neighbours(df.limit(0), df).count() == 0
    assert hamming_search.find_nearest_neighbours(df, df.limit(0)).count() == 0


def test_sign_code_sets_bits_only_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, float("nan"), None, 2.0, 0.0, 0.0, 3.0], [], None]
    df = make_df(spark, [(vector,) for vector in vectors], "vector array<float>")
    codes = [
        row[0] for row in df.select(hamming_search.sign_code(F.col("vector"))).collect()
    ]
    assert codes == [bytes([0b10000100, 0b10000000]), None, None]


def test_search_matches_brute_force_on_stored_embeddings(spark, large_tables):
    rows = read_stored_rows(large_tables, "embeddings")
    items = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in rows
    ]
    query_rows = [item for item in items if item[0] % 20 == 0]
    result = queries.nearest_sign_codes(spark, large_tables)
    assert collect_sorted(result) == brute_force_nearest(query_rows, items, 10)
