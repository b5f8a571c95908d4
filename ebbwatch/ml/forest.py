"""A full-depth random forest stored as a DataFrame.

Full-depth trees have about one node for every few rows, and MLlib would hold all of them on the driver. Here, large
nodes are split using histograms aggregated across partitions. Once no large nodes remain, rows are grouped by tree
and node, and each group builds its subtree locally (PLANET: Panda et al., 2009). Scoring cogroups bounded buckets of
rows with bounded buckets of trees and sums the votes. Only bin edges and large-node splits are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    HasSeed,
    HasWeightCol,
)
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from ebbwatch.ml.trees import (
    VOTE_SCALE,
    NODE_DTYPE,
    Batch,
    TreeGrower,
    find_leaf_indices,
    unpack,
)
from ebbwatch.sources.storage import materialise

BLOCK_ROWS = 8192
# Nodes with more rows than this count as large and are split using distributed histograms.
BRANCH_ROWS = 32_768
# Approximate number of rows and bytes of tree data per scoring task.
LANE_ROWS = 131_072
GROVE_BYTES = 32 * 1024 * 1024

BinEdges = Sequence[Sequence[float]]


def _compute_bin_edges(df: DataFrame, column: str, bin_count: int) -> BinEdges:
    """Compute equal-frequency bin edges per feature. Low-cardinality features get one bin per distinct value."""
    grouped = df.select(
        posexplode(vector_to_array(column)).alias("input", "value")
    ).groupBy("input", "value")
    window = Window.partitionBy("input")
    ordered_window = window.orderBy("value")
    cumulative = F.sum("count").over(ordered_window)
    total = F.sum("count").over(window)
    ends_bin = floor(cumulative * bin_count / total) > floor(
        (cumulative - col("count")) * bin_count / total
    )
    midpoint = col("value") / 2 + lead("value").over(ordered_window) / 2
    edges = grouped.count().withColumn(
        "border", when(ends_bin | (count("*").over(window) <= bin_count), midpoint)
    )
    # Collects only one row per feature.
    return [
        row[1]
        for row in sorted(
            edges.groupBy("input").agg(sort_array(collect_list("border"))).collect()
        )
    ]


def _bin_vector(column: str, borders: BinEdges) -> Column:
    """Encode a feature vector as bin indices, one byte per feature."""

    def to_bins(points: pa.Array) -> pa.Array:
        values = points.flatten().to_numpy().reshape(len(points), len(borders))
        bins = np.column_stack(
            [
                np.searchsorted(edges, values[:, i]).astype("u1")
                for i, edges in enumerate(borders)
            ]
        )
        return pa.array([row.tobytes() for row in bins], pa.binary())

    return arrow_udf(to_bins, "binary")(vector_to_array(column))


def _pack_blocks(df: DataFrame) -> DataFrame:
    """Pack materialised ``bins``, ``label`` and ``weight`` rows into numbered blocks, preserving row order."""

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("row_id")
        batch = Batch(
            unpack(group["bins"], "u1"),
            np.asarray(group["label"], "u1"),
            np.asarray(group["weight"], "<f4"),
        )
        return pa.Table.from_pylist(
            [{"block": group["block"][0].as_py(), **batch.packed()}]
        )

    numbered_df = df.withColumn("row_id", monotonically_increasing_id())
    grouped = numbered_df.withColumn("block", expr(f"row_id div {BLOCK_ROWS}")).groupBy(
        "block"
    )
    blocks = grouped.applyInArrow(
        pack, "block long, bins binary, labels binary, weights binary"
    )
    return materialise(
        blocks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )


def _map_blocks_by_node(
    blocks: DataFrame,
    grower: TreeGrower,
    top_nodes: list[dict],
    node_ids: dict[int, list[int]],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's bootstrapped rows at the given ``node_ids`` of each tree.

    ``top_nodes`` holds the nodes built so far for each tree.
    """
    trees = {
        tree: np.array(
            [top_nodes[tree][i] for i in sorted(top_nodes[tree])], NODE_DTYPE
        )
        for tree in node_ids
    }

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            rows = Batch.of(packed)
            block = packed["block"][0].as_py()
            for tree, nodes in trees.items():
                sample = grower.bootstrap(rows, tree, block)
                leaf_ids = nodes["node"][find_leaf_indices(nodes, sample.bins)]
                for node in node_ids[tree]:
                    if len(row_indices := np.flatnonzero(leaf_ids == node)):
                        key = {"tree": tree, "node": node, "block": block}
                        yield pa.RecordBatch.from_pylist(
                            [key | func(sample.take(row_indices), tree, node)]
                        )

    return blocks.mapInArrow(
        map_partition, f"tree long, node long, block long, {schema}"
    )


def _split_large_nodes(
    blocks: DataFrame,
    grower: TreeGrower,
    top_nodes: list[dict],
    node_ids: dict[int, list[int]],
) -> DataFrame:
    """Find the best ``split`` for each large node, with the row counts ``below`` and ``above`` its threshold."""

    def build_histograms(rows: Batch, tree: int, node: int) -> dict:
        features = grower.tried_inputs(tree, np.array([node]))
        node_indices = np.zeros(len(rows.labels), np.intp)
        bin_sizes = np.array(
            [
                np.bincount(rows.bins[:, i], minlength=grower.bin_count)
                for i in features[0]
            ],
            "<i8",
        )
        return {
            "sums": grower.histograms(rows, node_indices, features).tobytes(),
            "sizes": bin_sizes.tobytes(),
        }

    def find_split(group: pa.Table) -> pa.Table:
        group, tree, nodes = (
            group.sort_by("block"),
            group["tree"][0].as_py(),
            np.asarray(group["node"][:1]),
        )
        features = grower.tried_inputs(tree, nodes)
        sums = (
            unpack(group["sums"], "f8")
            .reshape(len(group), 2, grower.bin_count, *features.shape)
            .sum(0)
        )
        [split] = grower.split(nodes, features, sums)
        bin_sizes = (
            unpack(group["sizes"], "<i8")
            .reshape(len(group), -1, grower.bin_count)
            .sum(0)
        )
        below, above = np.split(
            bin_sizes[features[0] == split["input"]][0], [int(split["cut"]) + 1]
        )
        return pa.table(
            {
                "tree": [tree],
                "split": [split.tobytes()],
                "below": [below.sum()],
                "above": [above.sum()],
            }
        )

    histograms = _map_blocks_by_node(
        blocks,
        grower,
        top_nodes,
        node_ids,
        build_histograms,
        "sums binary, sizes binary",
    )
    return histograms.groupBy("tree", "node").applyInArrow(
        find_split, "tree long, split binary, below long, above long"
    )


def _grow_forest(
    blocks: DataFrame, grower: TreeGrower, tree_count: int, row_count: int
) -> DataFrame:
    """Train the forest and return ``tree`` and packed ``nodes`` rows: one per tree's top levels and one per subtree."""
    spark = blocks.sparkSession
    top_nodes = [{1: (1, 0, 0, 0, 0)} for _ in range(tree_count)]
    roots = {tree: [1] for tree in range(tree_count)}
    large_nodes, small_nodes = (roots, {}) if row_count > BRANCH_ROWS else ({}, roots)
    while large_nodes:
        splits = _split_large_nodes(blocks, grower, top_nodes, large_nodes).collect()
        large_nodes = {}
        for tree, packed, *child_sizes in splits:
            [split] = np.frombuffer(packed, NODE_DTYPE)
            top_nodes[tree][int(split["node"])] = split.item()
            for child, size in enumerate(
                child_sizes if split["gain"] else [], 2 * int(split["node"])
            ):
                top_nodes[tree][child] = (child, 0, 0, 0, 0)
                (large_nodes if size > BRANCH_ROWS else small_nodes).setdefault(
                    tree, []
                ).append(child)

    def build_subtree(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        nodes = grower.branch(Batch.of(group.sort_by("block")), tree, node)
        return pa.table({"tree": [tree], "nodes": [nodes.tobytes()]})

    def pack_top_nodes(tree: int) -> bytes:
        final_ids = sorted(top_nodes[tree].keys() - small_nodes.get(tree, []))
        return np.array(
            [top_nodes[tree][node_id] for node_id in final_ids], NODE_DTYPE
        ).tobytes()

    schema = "bins binary, labels binary, weights binary"
    node_blocks = _map_blocks_by_node(
        blocks, grower, top_nodes, small_nodes, lambda rows, *_: rows.packed(), schema
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(tree_count * row_count * grower.width / GROVE_BYTES),
    )
    grouped = node_blocks.repartition(num_tasks, "tree", "node").groupBy("tree", "node")
    top_df = spark.createDataFrame(
        pa.table(
            {"tree": list(roots), "nodes": [pack_top_nodes(tree) for tree in roots]}
        )
    )
    subtrees = grouped.applyInArrow(build_subtree, "tree long, nodes binary")
    return materialise(subtrees.union(top_df.filter(length("nodes") > 0)))


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"borders": self.instance.borders}
        )
        self.instance.branches.write.parquet(f"{path}/branches")


class DeepForestModel(Model, HasFeaturesCol, HasProbabilityCol, MLReadable, MLWritable):
    """A fitted forest that adds class probabilities, averaged over the trees in the ``branches`` DataFrame."""

    def __init__(
        self, branches: DataFrame, borders: BinEdges, **column_params: str
    ) -> None:
        super().__init__()
        self.branches, self.borders = branches, borders
        self._set(**column_params)

    @classmethod
    def load(cls, path: str) -> "DeepForestModel":
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        return cls(
            spark.read.parquet(f"{path}/branches"),
            metadata["borders"],
            **metadata["paramMap"],
        )

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's impurity decrease, normalised per tree and averaged across trees."""
        num_features = len(self.borders)

        def compute_importances(branches: pa.Table) -> pa.Table:
            nodes = unpack(branches["nodes"], NODE_DTYPE)
            gains = np.bincount(nodes["input"], nodes["gain"], num_features)
            return pa.table(
                {"input": np.arange(num_features), "share": gains / (gains.sum() or 1)}
            )

        per_tree_df = self.branches.groupBy("tree").applyInArrow(
            compute_importances, "input long, share double"
        )
        sums = np.array(
            [
                row[1]
                for row in sorted(per_tree_df.groupBy("input").sum("share").collect())
            ]
        )
        return DenseVector(sums / (sums.sum() or 1))

    def _probabilities(self, bins_df: DataFrame) -> DataFrame:
        """Compute class probabilities for a materialised DataFrame of distinct ``_bins`` values."""

        def sum_votes(rows: pa.Table, branches: pa.Table) -> pa.Table:
            tree_ids = np.asarray(branches["tree"])
            votes = np.zeros(len(rows), np.int64)
            bins = unpack(rows["_bins"], "u1").reshape(len(rows), num_features)
            for tree in np.unique(tree_ids):
                nodes = unpack(branches["nodes"].filter(tree_ids == tree), NODE_DTYPE)
                nodes = nodes.take(nodes["node"].argsort(kind="stable"))
                for start in range(0, len(bins), stride):
                    votes[start : start + stride] += nodes["vote"][
                        find_leaf_indices(nodes, bins[start : start + stride])
                    ]
            return pa.table(
                {
                    "_bins": rows["_bins"],
                    "votes": votes,
                    "trees": np.full(len(rows), len(set(tree_ids))),
                }
            )

        num_features = len(self.borders)
        stride = 2 * BLOCK_ROWS
        row_count = bins_df.count()
        tree_buckets = math.ceil(
            (self.branches.agg(F.sum(length("nodes"))).first()[0] or 1) / GROVE_BYTES
        )
        cores_per_bucket = math.ceil(
            bins_df.sparkSession.sparkContext.defaultParallelism / tree_buckets
        )
        row_buckets = max(
            math.ceil(row_count / LANE_ROWS),
            min(math.ceil(row_count / BLOCK_ROWS), cores_per_bucket),
            1,
        )

        def group_by_tile(df: DataFrame, base_tile: Column, offsets: range):
            replicated_df = df.withColumn(
                "tile", explode(lit(list(offsets)))
            ).withColumn("tile", col("tile") + base_tile)
            return replicated_df.repartition(
                4 * row_buckets * tree_buckets, "tile"
            ).groupBy("tile")

        rows = group_by_tile(
            bins_df,
            pmod(xxhash64("_bins"), lit(row_buckets)) * tree_buckets,
            range(tree_buckets),
        )
        trees = group_by_tile(
            self.branches,
            col("tree") % tree_buckets,
            range(0, row_buckets * tree_buckets, tree_buckets),
        )
        votes_df = rows.cogroup(trees).applyInArrow(
            sum_votes, "_bins binary, votes long, trees long"
        )
        proba = coalesce(
            try_divide(F.sum("votes"), F.sum("trees") * VOTE_SCALE), lit(0.0)
        )
        return votes_df.groupBy("_bins").agg(
            array_to_vector(array(1 - proba, proba)).alias(self.getProbabilityCol())
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        binned_df = materialise(
            df.withColumn("_bins", _bin_vector(self.getFeaturesCol(), self.borders))
        )
        probabilities = self._probabilities(
            materialise(binned_df.select("_bins").distinct())
        )
        return binned_df.join(probabilities.hint("merge"), "_bins", "left").drop(
            "_bins"
        )


class DeepForest(
    Estimator, HasFeaturesCol, HasLabelCol, HasWeightCol, HasProbabilityCol, HasSeed
):
    """A random forest for binary labels (0 and 1), with parameters named as in MLlib's ``RandomForestClassifier``.

    Each tree is trained on a bootstrap sample and splits on Gini impurity. Materialise the input before fitting.
    """

    numTrees = Param(Params._dummy(), "numTrees", "the number of trees")
    maxDepth = Param(
        Params._dummy(), "maxDepth", "the most splits above a leaf, up to 30"
    )
    maxBins = Param(Params._dummy(), "maxBins", "the most bins of an input, up to 256")
    featureSubsetStrategy = Param(
        Params._dummy(), "featureSubsetStrategy", "the inputs tried at a split: 'sqrt'"
    )

    def __init__(self, **settings: object) -> None:
        super().__init__()
        self._setDefault(
            numTrees=20, maxDepth=30, maxBins=32, featureSubsetStrategy="sqrt", seed=0
        )
        self._set(**settings)

    def _fit(self, df: DataFrame) -> DeepForestModel:
        column = self.getFeaturesCol()
        max_depth = self.getOrDefault("maxDepth")
        bin_count = self.getOrDefault("maxBins")
        if (
            max_depth > 30
            or bin_count > 256
            or self.getOrDefault("featureSubsetStrategy") != "sqrt"
        ):
            raise ValueError(
                "A deep forest has at most 30 levels and 256 bins, and tries 'sqrt' inputs at a split"
            )
        bin_edges = _compute_bin_edges(df, column, bin_count)
        binned_df = df.select(
            _bin_vector(column, bin_edges), self.getLabelCol(), self.getWeightCol()
        )
        grower = TreeGrower(
            len(bin_edges), bin_count, max_depth, self.getSeed() % 2**64
        )
        blocks = _pack_blocks(binned_df.toDF("bins", "label", "weight"))
        branches = _grow_forest(
            blocks, grower, self.getOrDefault("numTrees"), df.count()
        )
        return DeepForestModel(
            branches,
            bin_edges,
            featuresCol=column,
            probabilityCol=self.getProbabilityCol(),
        )
