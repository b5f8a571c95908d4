"""Pack tokenised documents into fixed-length training sequences, splitting only documents that exceed that length.

Pieces are hash-partitioned into bounded-size shards, and each shard is packed by an island-model genetic algorithm.
Each island runs as its own group; between epochs, a shuffle migrates its best packing to the next island in the ring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from ebbwatch.llm.batches import lengths_to_offsets, ranges, iter_slices
from ebbwatch.llm.columns import text_or_empty
from ebbwatch.llm.genetic import Island
from ebbwatch.llm.scratch import spill_to_scratch
from ebbwatch.llm.tokens import TextEncoder, broadcast_tokenizer
from ebbwatch.operators.columns import quoted
from ebbwatch.sources.storage import materialise

SEQUENCE_LENGTH = 2048
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_INT_LIST_TYPE = pa.list_(pa.int32())
_ISLAND_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "lengths": _INT_LIST_TYPE,
        "packings": pa.list_(_INT_LIST_TYPE),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search parameters. The work per piece is independent of the corpus size."""

    pieces_per_shard: int = 4096
    islands: int = 3
    population: int = 3
    epochs: int = 3
    generations: int = 6
    seed: int = 42


def _cut(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
    end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(tokens.itemsize * lengths_to_offsets(end - start)),
        pa.py_buffer(tokens),
    ]
    token_bytes = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers)
    return pa.record_batch(
        [doc_ids.take(doc_idx), piece_idx, start, end - start, token_bytes],
        PIECE_SCHEMA.names,
    ).cast(PIECE_SCHEMA)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split into ``capacity``-token pieces; only the first can be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32 values).
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _build_library_encoder(tokenizer_broadcast.value)
            offset = 0
            for texts in iter_slices(batch["text"]):
                yield _cut(
                    batch["doc_id"].slice(offset, len(texts)),
                    encoder(texts),
                    capacity,
                    end_id,
                )
                offset += len(texts)

    inputs = docs.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return inputs.mapInArrow(tokenize_batches, from_arrow_schema(PIECE_SCHEMA))


def _build_library_encoder(tokenizer_json: str) -> TextEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenize_word = tokenizer.model.tokenize
    return TextEncoder(
        tokenizer,
        lambda words: [[token.id for token in tokenize_word(word)] for word in words],
    )


def _evolve_islands(
    populations: DataFrame, capacity: int, search: GeneticSearchConfig, epoch: int
) -> DataFrame:
    """Run one epoch on every island. Each island has a deterministic seed, so task retries give the same packings."""

    def evolve(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda row: row["lengths"] is None)
        state = rows[0]
        island = Island(
            np.array(state["lengths"]),
            capacity,
            (search.seed, state["shard"], state["island"], epoch),
        )
        population = [np.array(packing) for row in rows for packing in row["packings"]]
        packings = island.evolve(population, search.population, search.generations)
        return pa.Table.from_pylist(
            [state | {"packings": packings, "cost": island.cost(packings[0])}],
            _ISLAND_SCHEMA,
        )

    return populations.groupBy("shard", "island").applyInArrow(
        evolve, from_arrow_schema(_ISLAND_SCHEMA)
    )


def _migrate(islands: DataFrame, search: GeneticSearchConfig) -> DataFrame:
    """Keep each island's population and copy its best packing to the next island in the ring."""
    residents = struct("island", "lengths", "packings")
    migrant = struct(
        ((col("island") + 1) % search.islands).alias("island"),
        lit(None).cast("array<int>").alias("lengths"),
        F.slice("packings", 1, 1).alias("packings"),
    )
    return islands.select("shard", inline(array(residents, migrant)))


def _compute_placements(
    items: DataFrame, capacity: int, search: GeneticSearchConfig
) -> DataFrame:
    """Pack items by ``length`` and return their ``offset`` and ``sequence_id`` (the sequence's first ``item``)."""
    shard_count = max(1, -(-items.count() // search.pieces_per_shard))
    members = sort_array(collect_list(struct("item", "length"))).alias("members")
    shards = materialise(
        items.groupBy(pmod(xxhash64("item"), lit(shard_count)).alias("shard")).agg(
            members
        )
    )

    islands = shards.select(
        "shard",
        explode(sequence(lit(0), lit(search.islands - 1))).alias("island"),
        col("members.length").cast("array<int>").alias("lengths"),
        array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(search.epochs):
        islands = _evolve_islands(
            _migrate(islands, search) if epoch else islands, capacity, search, epoch
        )
    best_packings = islands.groupBy("shard").agg(
        min_by(col("packings")[0], struct("cost", "island")).alias("bin")
    )

    assignments = shards.join(best_packings, "shard").select(
        "shard", inline(arrays_zip("members", "bin"))
    )
    bin_window = Window.partitionBy("shard", "bin").orderBy("members.item")
    return assignments.select(
        "members.item",
        first("members.item").over(bin_window).alias("sequence_id"),
        (F.sum("members.length").over(bin_window) - col("members.length")).alias(
            "offset"
        ),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    search: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows with a ``length``, aiming for the fewest sequences.

    The search uses only the lengths; the other columns are written once and joined back. A row whose length
    is null or outside the range 1 to ``capacity`` gets its own sequence.
    """
    payload = struct(*map(quoted, pieces.drop("sequence_id", "offset").columns)).alias(
        "own"
    )
    # Persist the generated ids so that they stay stable across downstream steps and retries.
    indexed = spill_to_scratch(
        pieces.select(monotonically_increasing_id().alias("item"), "length", payload),
        "pieces",
    )
    packable = indexed.where(col("length").between(1, capacity - 1)).select(
        "item", "length"
    )
    return indexed.join(
        _compute_placements(packable, capacity, search).hint("shuffle_hash"),
        "item",
        "left",
    ).select(
        "own.*",
        coalesce("sequence_id", "item").alias("sequence_id"),
        coalesce("offset", lit(0)).cast("long").alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    search: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Pack the pieces from ``tokenize_and_split`` into sequences of at most ``capacity`` tokens.

    A null or empty text yields one piece containing only ``end_id``. Every row is packed, including duplicates and
    rows with a null id, and texts can be any length. Empty input returns no pieces; other columns are ignored. The
    seed breaks ties between equally good packings, so the same input files give the same result.
    """
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file, capacity, end_id), capacity, search
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
