"""Near-duplicate document detection using MinHash LSH buckets and star-shaped candidate edges.

1. Deduplicate identical shingle sets: link each document to the smallest id with that set, which represents it.
2. In each bucket, the smallest id is the hub and has one candidate edge to each member: n edges, not n^2 pairs.
3. Verify each star on the full shingle sets, in bounded-size blocks that each include the hub. Members that don't
   match the hub become centres in turn, so that no edge between two members is missed.
4. Find the remaining edges between the blocks of a large star: regroup its members with a prefix filter, then
   compare the members outside each group's largest component with the rest of that group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    every,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ebbwatch.llm.batches import map_slices
from ebbwatch.llm.columns import text_or_empty
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.minhash import (
    SKETCH_TYPE,
    SimilarityConfig,
    MinHashSketcher,
    find_spanning_edges,
)
from ebbwatch.llm.prefix_filter import group_by_prefix
from ebbwatch.llm.scratch import spill_to_scratch
from ebbwatch.operators.columns import quoted
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.sources.storage import materialise

BLOCK_BYTES = 4 << 20
# Minimum weight of a text in bytes, which also bounds the number of texts per block.
MIN_BYTES = 32 << 10


def _weight() -> Column:
    return greatest(octet_length("text"), lit(MIN_BYTES)).alias("weight")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = map_slices(col("text"), lambda: MinHashSketcher(similarity), SKETCH_TYPE)
    return spill_to_scratch(
        texts.select("doc_id", _weight(), inline(array(sketch))), "sketches"
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and edges from each representative document to its duplicates."""
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representatives = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("weight").alias("weight"),
        any_value("buckets").alias("buckets"),
        F.count("*").alias("copies"),
    )
    distinct_sketches = spill_to_scratch(representatives, "distinct-sets")
    duplicated = distinct_sketches.filter("copies > 1").select(
        "fingerprint", col("doc_id").alias("a")
    )
    return distinct_sketches, valid_sketches.join(duplicated, "fingerprint").select(
        "a", col("doc_id").alias("b")
    )


def _build_star_groups(distinct_sketches: DataFrame) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``weight`` for every member of each hub's buckets, including the hub."""
    entries = distinct_sketches.select(
        "doc_id", "weight", explode("buckets").alias("bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    # Materialise so that both sides of the join get their own shuffle, which lets Spark split a skewed bucket.
    hubs = materialise(id_ranges.filter("hub < last").drop("last"))
    return materialise(
        entries.join(hubs, "bucket")
        .groupBy("hub", "doc_id")
        .agg(F.max("weight").alias("weight"))
    )


def _block_count(weight: Column, block_bytes: Column | int) -> Column:
    return ceil(weight / block_bytes).cast("int")


def _block_id(count: str) -> Column:
    return pmod(xxhash64("doc_id"), count).cast("int")


def _build_star_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of a star, replicating the hub to every tile."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("doc_id") == col("hub"), all_blocks).otherwise(
        array(_block_id("blocks"))
    )
    return members.select(
        "hub", explode(blocks).alias("tile"), "doc_id", col("doc_id").alias("component")
    )


def _build_unmatched_tiles(
    members: DataFrame, components: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tiles pairing each unmatched block (outside the group's largest component) with every other block."""
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = materialise(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    component_weights = labelled.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    unmatched_weight = F.sum("weight") - F.max("weight")
    # A few unmatched members are cheap to replicate, so the largest component can use smaller blocks and more tasks.
    main_block_bytes = least(
        greatest(unmatched_weight, lit(block_bytes / 4)), lit(block_bytes)
    )
    block_plans = component_weights.groupBy("hub").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        _block_count(F.max("weight"), main_block_bytes).alias("main_blocks"),
        _block_count(unmatched_weight, block_bytes).alias("stray_blocks"),
    )
    is_unmatched = col("component") != col("main")
    unmatched_blocks = col("stray_blocks")
    block = when(is_unmatched, _block_id("stray_blocks")).otherwise(
        unmatched_blocks + _block_id("main_blocks")
    )
    paired_blocks = sequence(
        lit(0),
        when(is_unmatched, unmatched_blocks + col("main_blocks")).otherwise(
            unmatched_blocks
        )
        - 1,
    )
    tiles = transform(
        array_remove(paired_blocks, block),
        lambda other: sort_array(array(block, other)),
    )
    unresolved = labelled.join(
        materialise(block_plans.filter(unmatched_blocks > 0)), "hub"
    )
    return unresolved.select("hub", explode(tiles).alias("tile"), "doc_id", "component")


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return spanning edges between the near-duplicates in each tile. A tile yields fewer edges than it has texts."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        edges = find_spanning_edges(
            tile["text"].combine_chunks(), tile["component"].to_numpy(), similarity
        )
        endpoints = tile["doc_id"].to_numpy()[
            np.array(list(edges), np.intp).reshape(-1, 2)
        ]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    return (
        tiles.join(texts, "doc_id")
        .groupBy("hub", "tile")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    The similarity threshold is inclusive. Texts that are null or have no words match nothing, and long texts are
    never truncated. Rows that share an id form one document that can match on any of their texts, but each still
    gets an output row. A row with a null id matches nothing, has a null component and is kept. Empty input returns
    no rows; other columns are ignored. Group size is unlimited, and ``block_bytes`` only affects partitioning.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    sketches = _compute_sketches(texts, similarity)
    distinct_sketches, edges = _deduplicate_sketches(sketches)
    stars = _build_star_groups(distinct_sketches)
    block_counts = materialise(
        stars.groupBy("hub").agg(
            _block_count(F.sum("weight"), block_bytes).alias("blocks")
        )
    )
    candidates = spill_to_scratch(
        _get_member_texts(stars, texts).distinct(), "candidate-texts"
    )

    edges = edges.union(
        _verify_candidates(
            _build_star_tiles(stars.join(block_counts, "hub")), candidates, similarity
        )
    )
    components = connected_components(edges)
    if not (large_stars := block_counts.filter("blocks > 1")).isEmpty():
        large_star_texts = _get_member_texts(stars.join(large_stars, "hub"), candidates)
        groups = group_by_prefix(large_star_texts.select("*", _weight()), similarity)
        extra_edges = _verify_candidates(
            _build_unmatched_tiles(groups, components, block_bytes),
            large_star_texts,
            similarity,
        )
        components = connected_components(components.toDF("a", "b").union(extra_edges))

    component = coalesce("component", "doc_id")
    return sketches.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping each group's smallest id. For a repeated id, keep the text that sorts first."""
    results_by_id = (
        near_duplicate_groups(docs, similarity)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    affected = results_by_id.agg(
        every("kept").alias("kept"), F.count("*").alias("rows")
    ).filter("not kept or rows > 1")
    affected = materialise(affected)
    columns = [*map(quoted, docs.columns)]
    unaffected = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    ).select(*columns)
    if (duplicate_ids := affected.filter("kept").select("doc_id")).isEmpty():
        return unaffected
    first_row = min_by(struct(*columns), struct("text")).alias("own")
    duplicate_rows = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    return unaffected.union(
        duplicate_rows.groupBy("doc_id").agg(first_row).select("own.*")
    )
