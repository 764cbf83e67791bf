"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Codes are split into ``m`` segments, each the key of a hash table. Step ``m * r + s`` of a search
looks up all values that differ from the query's segment ``s`` in exactly ``r`` bits. Any code not
found in steps 0 to ``d`` has a Hamming distance greater than ``d``, so a query is complete once
the step number reaches its k-th smallest distance (Norouzi, Punjani and Fleet, 2014, "Fast exact
search in Hamming space with multi-index hashing").

The tables are partitioned into pages by the high bits of their keys. For each radius, one shuffle
sends the active queries to the pages within that radius, and each page's task enumerates the low
bits locally. This avoids shuffling a row for each of the thousands of lookups at a large radius.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm.frames import Materialiser
from flowsentry.llm.hamming_pages import CELL_KEY_COLUMNS, search_cells
from flowsentry.sources.parquet import materialize, scratch_tables

MIN_SEGMENT_BITS = 8
SLOT_BITS = 12
ROWS_PER_SHARE = 100_000


def sign_code(vector: Column) -> Column:
    """Quantise a vector to one bit per dimension (1 if positive), as bytes. Nulls are preserved."""

    def pack_byte(offset: Column) -> Column:
        sign_bits = (
            F.nanvl(F.get(vector, offset + bit), F.lit(0.0)) > 0 for bit in range(8)
        )
        value = sum(
            F.when(is_set, 128 >> bit).otherwise(0)
            for bit, is_set in enumerate(sign_bits)
        )
        return F.lpad(F.hex(value), 2, "0")

    offsets = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0, F.unhex(F.array_join(F.transform(offsets, pack_byte), ""))
    )


@dataclass(frozen=True)
class _Segments:
    bits: int
    count: int

    @classmethod
    def suiting(cls, bits: int, rows: int) -> _Segments:
        """Choose segments of about ``log2(rows)`` bits, so each lookup matches only a few codes."""
        return cls(bits, math.ceil(bits / max(math.log2(rows + 1), MIN_SEGMENT_BITS)))

    @property
    def edges(self) -> list[int]:
        return [self.bits * i // self.count for i in range(self.count + 1)]

    @property
    def widths(self) -> list[int]:
        return [end - start for start, end in zip(self.edges, self.edges[1:])]

    def of(self, code: Column) -> Column:
        """Split ``code`` into segment values, parsing each from the hex digits it spans."""
        hex_digits = F.rpad(F.hex(code), self.bits // 4, "0")
        values = []
        for end, width in zip(self.edges[1:], self.widths):
            hex_start = (end - width) // 4
            hex_end = math.ceil(end / 4)
            raw_value = F.conv(
                F.substring(hex_digits, hex_start + 1, hex_end - hex_start), 16, 10
            ).cast("bigint")
            values.append(
                F.shiftright(raw_value, 4 * hex_end - end).bitwiseAND((1 << width) - 1)
            )
        return F.array(*values)


def find_nearest_neighbours(
    queries: DataFrame, items: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's ``k`` nearest items: ``query_id``, ``rank``, ``item_id``, ``distance``.

    Both inputs need an ``id`` and a binary ``code``. Ties are broken by ascending id, so a query
    that is also an item matches itself unless ``k`` smaller ids have the same code. Rows with a
    null id or a null or empty code are ignored, duplicate rows are dropped, and short codes are
    padded with zero bits. If there are fewer than ``k`` items, all are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tagged_inputs = (
        df.select("id", "code", F.lit(is_item).alias("is_item"))
        for df, is_item in ((queries, False), (items, True))
    )
    with scratch_tables(items.sparkSession, "hamming-search") as checkpoint:
        valid_rows = checkpoint(
            reduce(DataFrame.union, tagged_inputs).where(
                "id IS NOT NULL AND length(code) > 0"
            )
        )
        max_code_bytes, n_items = valid_rows.agg(
            F.max(F.length("code")), F.count_if("is_item")
        ).first()
        segments = _Segments.suiting(8 * (max_code_bytes or 1), n_items)
        k = min(k, n_items)
        code = segments.of(F.col("code")).alias("code")
        queries = valid_rows.where("NOT is_item").select(
            code, F.col("id").alias("query_id")
        )
        items = valid_rows.where("is_item").select(code, F.col("id").alias("item_id"))
        # Among items with the same code, only the k smallest ids can appear in a result.
        candidates = checkpoint(
            _top_k_per_code(items.distinct(), k, "item_id").drop("rank")
        )
        neighbours = _search(
            checkpoint(queries.select("code").distinct()),
            candidates,
            segments,
            k,
            checkpoint,
        )
        results = queries.distinct().join(neighbours, "code")
        return materialize(results.select("query_id", "rank", "item_id", "distance"))


def _top_k_per_code(rows: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows per code. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("code").orderBy(*order_by))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _search(
    query_codes: DataFrame,
    items: DataFrame,
    segments: _Segments,
    k: int,
    checkpoint: Materialiser,
) -> DataFrame:
    """Expand the search until it covers each query's ``bound``, its k-th smallest distance so far.

    Each query starts with a sentinel neighbour at the maximum distance, which is evicted once
    ``k`` items are found.
    """
    null_item_id = F.lit(None).cast(items.schema["item_id"].dataType)
    max_distance = F.lit(segments.bits)
    top_k = query_codes.withColumns({"item_id": null_item_id, "distance": max_distance})
    active_queries = query_codes.withColumn("bound", max_distance)
    results = []
    for radius in range(segments.bits // segments.count + 1):
        cells = _partition_into_cells(
            _explode_segment_prefixes(items),
            _generate_probes(active_queries, segments, radius),
            checkpoint,
        )
        search = partial(search_cells, slot_bits=SLOT_BITS, radius=radius, k=k)
        matches = cells.mapInArrow(search, top_k.schema.toNullable())
        ranked = _top_k_per_code(
            matches.union(top_k), k, "distance", F.asc_nulls_last("item_id")
        )
        bound = F.max("distance").over(Window.partitionBy("code"))
        state = checkpoint(ranked.withColumn("bound", bound))

        is_complete = F.col("bound") < segments.count * (radius + 1)
        results.append(state.where(is_complete & F.isnotnull("item_id")))
        top_k = state.where(~is_complete).select(top_k.columns)
        active_queries = (
            state.where(~is_complete).where("rank = 1").select("code", "bound")
        )
        if active_queries.isEmpty():
            break
    return reduce(DataFrame.union, results)


def _explode_segment_prefixes(rows: DataFrame) -> DataFrame:
    """Explode each code into one row per ``segment``, with that segment's page ``prefix``."""
    exploded = rows.select("*", F.posexplode("code").alias("segment", "value"))
    return exploded.withColumn("prefix", F.shiftright("value", SLOT_BITS)).drop("value")


def _generate_probes(
    active_queries: DataFrame, segments: _Segments, radius: int
) -> DataFrame:
    """Emit one probe per query for each page whose prefix is within ``radius`` bits of its own.

    Bits are flipped from high to low, and a ``bit`` of -1 means no further flips.
    """
    prefix_bits = [width - SLOT_BITS for width in segments.widths]
    probes = _explode_segment_prefixes(active_queries).withColumn(
        "bit", F.lit(prefix_bits)[F.col("segment")]
    )
    for _ in range(min(radius, max(prefix_bits))):
        probes = probes.withColumn(
            "bit", F.expr("explode(sequence(-1, greatest(bit - 1, -1)))")
        )
        probes = probes.withColumn(
            "prefix", F.expr("prefix ^ if(bit < 0, 0, shiftleft(1L, bit))")
        )
    return probes.drop("bit")


def _partition_into_cells(
    entries: DataFrame, probes: DataFrame, checkpoint: Materialiser
) -> DataFrame:
    """Co-partition each page's entries and probes into cells of bounded size.

    Skewed pages are salted on both sides. Rows are replicated so that every combination of entry
    salt and probe salt forms its own cell.
    """
    rows = entries.unionByName(probes, allowMissingColumns=True)
    side_filters = {"entry": F.isnotnull("item_id"), "probe": F.isnull("item_id")}
    salt_counts = (
        F.ceil(F.count_if(is_side) / ROWS_PER_SHARE).alias(s)
        for s, is_side in side_filters.items()
    )
    skewed_pages = (
        rows.groupBy("segment", "prefix")
        .agg(*salt_counts)
        .where("entry > 1 OR probe > 1")
    )
    rows = rows.join(checkpoint(skewed_pages), ["segment", "prefix"], "left")
    for side, is_side in side_filters.items():
        n_salts = F.greatest(side, F.lit(1))
        row_salt = F.pmod(F.xxhash64("code", "item_id"), n_salts)
        all_salts = F.sequence(F.lit(0), n_salts - 1)
        salts = F.when(is_side, F.array(row_salt)).otherwise(all_salts)
        rows = rows.withColumn(f"{side}_share", F.explode(salts)).drop(side)
    return rows.repartition(*CELL_KEY_COLUMNS).sortWithinPartitions(
        *CELL_KEY_COLUMNS, F.asc_nulls_last("item_id")
    )
