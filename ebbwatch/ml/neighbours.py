"""Euclidean k-nearest-neighbour search without materialising all pairs.

Each tree partitions the points into cells of bounded size by recursively splitting oversized cells around randomly
sampled centres. Searching each point's own cell in several random trees finds most neighbours at a fixed cost per
point and tree. This also bounds the search radius; the exact search then joins materialised blocks of points and
keeps only the matches within that radius.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import count as counting
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    dense_rank,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from ebbwatch.ml.splitting import SEED
from ebbwatch.ml.tiles import (
    match_blocks,
    assign_to_nearest_centre,
    nearest_in_tile,
    pack_block,
)
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.operators.ordering import with_row_numbers
from ebbwatch.sources.storage import materialise

NEIGHBOURS = 5
CELL_POINTS = 1024
BRANCHES = 64
TREES_AT_ONCE = 4
BLOCKS_PER_TASK = 12
# The approximate search converges when a new batch of trees replaces less than this fraction of the neighbours.
SETTLED_SHARE = 0.04

_MATCHES = "user_id string, neighbour_id string, distance double"


class _PartitionForest(NamedTuple):
    """Each point's leaf ``cell`` in every ``tree``, and the centres used to split the cells at each level."""

    placed: DataFrame
    levels: list[DataFrame]


def _apply_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    func: Callable,
    schema: StructType | str,
    tile_rows: int,
) -> DataFrame:
    """Apply ``func`` to the query and candidate points of each ``cell``, one tile at a time.

    In a large cell, queries are hashed into ``lane`` buckets and candidates into ``block`` buckets. A tile pairs
    one query bucket with one candidate bucket.
    """

    def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / tile_rows).alias(count_col))

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("user_id"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    layout = broadcast_if_small(
        count_buckets(queries, "lanes").join(
            count_buckets(candidates, "blocks"), "cell"
        )
    )
    tile_keys = ["cell", "lane", "block"]
    left = queries.join(layout, "cell").withColumns(
        {"lane": hash_bucket("lanes"), "block": explode_buckets("blocks")}
    )
    right = candidates.join(layout, "cell").withColumns(
        {"lane": explode_buckets("lanes"), "block": hash_bucket("blocks")}
    )
    left, right = (
        side.select(*(col(name).alias(name) for name in side.columns))
        for side in (left, right)
    )
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(lambda a, b: func(a, b), schema)
    )


def _sample_centres(df: DataFrame, cell_points: int) -> DataFrame:
    """Sample distinct points from each oversized cell as centres, and give each a ``child`` cell ID."""
    distinct_df = df.filter(col("copy_no") == 1)
    child_id = xxhash64("cell", "user_id")
    oversized_cells = (
        distinct_df.groupBy("cell").count().filter(col("count") > cell_points)
    )
    ranked_df = distinct_df.withColumn(
        "draw", row_number().over(Window.partitionBy("cell").orderBy(child_id))
    )
    sampled_df = ranked_df.filter(col("draw") <= BRANCHES).join(oversized_cells, "cell")
    centres = sampled_df.filter(col("draw") <= ceil(2 * col("count") / cell_points))
    return materialise(
        centres.select("cell", "user_id", "point", child_id.alias("child"))
    )


def _assign_child_cells(
    df: DataFrame, centres: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows already in leaf cells, and the rest reassigned to the child cell of their nearest centre."""
    leaf_df = df.join(
        broadcast_if_small(centres.select("cell").distinct()), "cell", "left_anti"
    )
    columns = df.columns

    def reassign(tile_points: pa.Table, tile_centres: pa.Table) -> pa.Table:
        return assign_to_nearest_centre(tile_points.select(columns), tile_centres)

    return leaf_df, materialise(
        _apply_in_tiles(df, centres, reassign, df.schema, BRANCHES**2)
    )


def _build_forest(
    points: DataFrame, trees: Sequence[int], cell_points: int, seed: int
) -> _PartitionForest:
    replicated_df = points.withColumn("tree", explode(lit(list(trees))))
    df = replicated_df.withColumn("cell", xxhash64(lit(seed), "tree"))
    leaf_dfs, levels = [], []
    while not (centres := _sample_centres(df, cell_points)).isEmpty():
        leaf_df, df = _assign_child_cells(df, centres)
        leaf_dfs.append(leaf_df)
        levels.append(centres)
    return _PartitionForest(reduce(DataFrame.unionByName, leaf_dfs, df), levels)


def _search_cells(
    queries: DataFrame, candidates: DataFrame, count: int, cell_points: int
) -> DataFrame:
    sides = (df.select("cell", "user_id", "point") for df in (queries, candidates))
    return _apply_in_tiles(
        *sides, partial(nearest_in_tile, count=count), _MATCHES, 4 * cell_points
    )


def _top_k_matches(match_dfs: Sequence[DataFrame], count: int) -> DataFrame:
    combined_df = reduce(
        DataFrame.union,
        (df.select("user_id", "neighbour_id", "distance") for df in match_dfs),
    )
    rank = dense_rank().over(
        Window.partitionBy("user_id").orderBy("distance", "neighbour_id")
    )
    top_k_df = (
        combined_df.withColumn("place", rank).filter(col("place") <= count).distinct()
    )
    return materialise(
        top_k_df.select(
            "user_id", col("place").cast("bigint"), "neighbour_id", "distance"
        )
    )


def _build_norm_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Sort points by L2 norm and pack them into materialised blocks, with a few blocks per partition."""
    squared_norm = aggregate("point", lit(0.0), lambda acc, x: acc + x * x)
    numbered_df = with_row_numbers(
        df.withColumn("squared_length", squared_norm), ["squared_length", "user_id"]
    )
    assigned_df = numbered_df.withColumn(
        "block_no", floor((col("row_no") - 1) / block_size)
    )
    num_blocks = math.ceil(numbered_df.count() / block_size)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_blocks / BLOCKS_PER_TASK),
        min(num_blocks, math.ceil(2 * math.sqrt(cores))),
    )
    grouped = assigned_df.repartition(num_partitions, "block_no").groupBy("block_no")
    return materialise(
        grouped.applyInArrow(pack_block, "low double, high double, block binary")
    )


def _search_within_radius(
    queries: DataFrame, candidates: DataFrame, count: int, block_size: int
) -> DataFrame:
    """Find each query point's nearest matches within its ``radius`` in each block of candidates.

    Each task reads one materialised partition from each side, so joining the blocks needs no shuffle.
    """
    left = _build_norm_blocks(queries, block_size).toDF(
        "reach_low", "reach_high", "seekers"
    )
    right = _build_norm_blocks(candidates.withColumn("radius", lit(0.0)), block_size)
    ranges_overlap = (col("reach_low") <= col("high")) & (
        col("low") <= col("reach_high")
    )
    block_pairs = (
        left.hint("shuffle_replicate_nl")
        .join(right, ranges_overlap)
        .select("seekers", "block")
    )
    return block_pairs.mapInArrow(
        lambda batches: match_blocks(batches, count), _MATCHES
    )


def _knn_self_join(
    points: DataFrame, count: int, exact: bool, seed: int, cell_points: int
) -> DataFrame:
    num_points = points.count()
    forest = _build_forest(
        points,
        range(TREES_AT_ONCE if num_points > cell_points else 1),
        cell_points,
        seed,
    )
    matches = _top_k_matches(
        [_search_cells(forest.placed, forest.placed, count, cell_points)], count
    )
    if not forest.levels:
        return matches
    for start in () if exact else counting(TREES_AT_ONCE, TREES_AT_ONCE):
        leaf_df = _build_forest(
            points, range(start, start + TREES_AT_ONCE), cell_points, seed
        ).placed
        previous = matches
        matches = _top_k_matches(
            [previous, _search_cells(leaf_df, leaf_df, count, cell_points)], count
        )
        if (
            matches.join(previous, ["user_id", "neighbour_id"], "left_anti").count()
            < SETTLED_SHARE * count * num_points
        ):
            break

    radius_df = matches.filter(col("place") == count).select(
        "user_id", col("distance").alias("radius")
    )
    queries = points.join(radius_df, "user_id", "left").fillna({"radius": math.inf})
    queries = queries if exact else queries.filter(col("radius") == math.inf)
    if queries.isEmpty():
        return matches
    return _top_k_matches(
        [matches, _search_within_radius(queries, points, count, 4 * cell_points)], count
    )


def nearest_neighbours(
    points: DataFrame,
    count: int = NEIGHBOURS,
    exact: bool = True,
    seed: int = SEED,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each ``user_id`` by ``point``, or all other users if there are fewer.

    In high dimensions the radius prunes few candidates, so the ``exact`` search compares most pairs. The approximate
    search may substitute a few slightly farther neighbours, but still returns exact distances and the same number
    of neighbours per user.
    """
    points = materialise(points.select("user_id", "point"))
    # Ties are broken by smallest ID, so only the first count + 1 duplicates of a point can be neighbours.
    copy_no = row_number().over(Window.partitionBy("point").orderBy("user_id"))
    candidates = materialise(
        points.withColumn("copy_no", copy_no).filter(col("copy_no") <= count + 1)
    )
    first_duplicates = candidates.filter(col("copy_no") <= count).toDF(
        "neighbour_id", "point", "place"
    )
    excess_duplicates = points.join(candidates, "user_id", "left_anti").join(
        first_duplicates, "point"
    )
    duplicate_matches = excess_duplicates.select(
        "user_id", "place", "neighbour_id", lit(0.0)
    )
    return _knn_self_join(candidates, count, exact, seed, cell_points).union(
        duplicate_matches
    )
