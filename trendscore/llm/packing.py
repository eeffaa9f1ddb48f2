"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length.

Pieces are sorted by length and assigned round-robin to shards of a few thousand, so each shard has the corpus's
length distribution and packs about as tightly as a global packing. Each shard is evolved on several islands, one
Spark row each. Between epochs, a shuffle migrates each island's fittest packing to the next island of its shard.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from trendscore.llm.encoding import DocumentEncoder
from trendscore.llm.frames import (
    Columns,
    map_batches,
    slice_batches,
    materialize,
    unique_column_name,
)
from trendscore.llm.grouping_genetic import Island
from trendscore.llm.ragged import (
    as_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from trendscore.operators.numbering import add_group_row_numbers
from trendscore.operators.skew import get_shuffle_parallelism
from trendscore.sources.scratch import IterationState, releasing_shuffles

_SLICE_BYTES = 4 << 20
_ISLANDS_SCHEMA = "shard long, island int, lengths array<int>, packings array<array<int>>, bins int, unfitness double"


@dataclass(frozen=True)
class GeneticSearchSettings:
    """Genetic search budget. Cost per piece scales with every count except ``shard_size``, not with corpus size."""

    shard_size: int = 8192
    islands: int = 3
    population: int = 6
    epochs: int = 3
    generations: int = 8
    seed: int = 0


def split_into_pieces(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text and split it into pieces of ``capacity`` token ids. Only the first may be shorter.

    Returns the id, ``piece`` (zero-based), ``start`` within the document, ``length`` and ``ids`` as little-endian
    uint32; other columns are dropped. A null or empty text produces one piece with just the end token. Each row is
    treated as a separate document, even if its id is null or duplicated.
    """

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            doc = parent_indices(piece_counts)
            piece = concat_ranges(0, piece_counts)
            bounds = np.append(
                0, offsets[doc + 1] - (piece_counts[doc] - 1 - piece) * capacity
            )
            yield batch["id"].take(doc), piece, bounds[:-1] - offsets[doc], np.diff(
                bounds
            ), as_binary(ids, bounds)

    texts = docs.select(id_col, col(text_col).cast("string")).toDF("id", "text")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return map_batches(texts, encode_and_split, schema).withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    order: Sequence[str] = ("doc_id", "piece"),
    settings: GeneticSearchSettings = GeneticSearchSettings(),
) -> DataFrame:
    """Pack rows by ``length``, appending ``sequence_id`` and the ``offset`` within that sequence, contiguous from 0.

    No sequence exceeds ``capacity``, and no shard uses more sequences than best-fit decreasing would. ``order``
    breaks ties in length to make runs deterministic. Duplicate rows are packed separately. Raises if a length is
    null or not between 1 and ``capacity``; ``split_into_pieces`` never produces such lengths.
    """
    row_id_col = unique_column_name(pieces, "_row")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    length = col("length")
    n_total, n_full, n_short = pieces.agg(
        count("*"),
        count_if(length == capacity),
        count_if(length.between(1, capacity - 1)),
    ).first()
    if n_full + n_short < n_total:
        raise ValueError(
            f"{n_total - n_full - n_short} lengths are not between 1 and {capacity}"
        )
    n_shards = max(1, math.ceil(n_short / settings.shard_size))

    piece_lengths = pieces.select(
        col(row_id_col).alias("row"),
        length.cast("int"),
        struct(*order).alias("tiebreak"),
    )
    ranked = add_group_row_numbers(
        piece_lengths, [], ["length", "tiebreak", "row"], "rank"
    )
    full_placements = ranked.filter(length == capacity).selectExpr(
        "row", f"rank - {n_short + 1} AS sequence_id", "0 AS offset"
    )
    by_shard = ranked.filter(length < capacity).groupBy(
        (col("rank") % n_shards).alias("shard")
    )
    shards = materialize(
        by_shard.agg(
            sort_array(collect_list(struct("rank", "row", "length"))).alias("items")
        ).select(
            "shard",
            col("items.row").alias("rows"),
            col("items.length").alias("lengths"),
        )
    )
    fittest = _evolve_packings(
        shards.select("shard", "lengths"), n_shards, capacity, settings
    )
    placements = map_batches(
        shards.join(fittest, "shard"),
        _compute_placements,
        "row long, shard long, bin long, offset long",
    )
    short_placements = placements.selectExpr(
        "row", f"{n_full} + bin * {n_shards} + shard AS sequence_id", "offset"
    )
    return pieces.join(
        short_placements.union(full_placements).withColumnRenamed("row", row_id_col),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the piece ``lengths`` needed for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _evolve_packings(
    shards: DataFrame, n_shards: int, capacity: int, settings: GeneticSearchSettings
) -> DataFrame:
    """Run all epochs and return the fittest ``packing`` for each shard."""
    spark = shards.sparkSession
    state = IterationState()
    n_partitions = min(get_shuffle_parallelism(spark), n_shards * settings.islands)
    islands = shards.selectExpr(
        "shard", f"explode(sequence(0, {settings.islands - 1})) AS island", "lengths"
    )
    islands = islands.withColumn("packings", array().cast("array<array<int>>"))
    partition_id = (
        (col("shard") * settings.islands + col("island")) % n_partitions
    ).cast("int")
    for epoch in range(settings.epochs):
        with releasing_shuffles(spark):
            evolved = state.advance(
                _run_epoch(
                    islands.repartitionById(n_partitions, partition_id),
                    epoch,
                    capacity,
                    settings,
                )
            )
        elites = evolved.selectExpr(
            "shard",
            f"(island + 1) % {settings.islands} AS island",
            "packings[0] AS elite",
        )
        islands = evolved.join(elites, ["shard", "island"]).select(
            "shard",
            "island",
            "lengths",
            array_append("packings", col("elite")).alias("packings"),
        )
    fittest = min_by(col("packings")[0], struct("bins", "unfitness", "island"))
    return evolved.groupBy("shard").agg(fittest.alias("packing"))


def _run_epoch(
    islands: DataFrame, epoch: int, capacity: int, settings: GeneticSearchSettings
) -> DataFrame:
    def evolve_islands(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard, island_id, lengths, packings in zip(*batch.columns):
                shard = shard.as_py()
                island_id = island_id.as_py()
                lengths = lengths.values.to_numpy()
                rng = np.random.default_rng([settings.seed, shard, island_id, epoch])
                island = Island(
                    lengths.astype(np.int64), capacity, settings.population, rng
                )
                if epoch:
                    island.admit(
                        [
                            packing.values.to_numpy().astype(np.int64)
                            for packing in packings
                        ]
                    )
                else:
                    island.found()
                island.evolve(settings.generations)
                bins, unfitness = island.unfitness(island.packings[0])
                yield [shard], [island_id], [lengths], pa.array([island.packings]), [
                    bins
                ], [unfitness]

    return map_batches(islands, evolve_islands, _ISLANDS_SCHEMA)


def _compute_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for shard, *lists in zip(
            *batch.select(["shard", "rows", "lengths", "packing"]).columns
        ):
            rows, lengths, packing = (values.values.to_numpy() for values in lists)
            order = np.argsort(packing, kind="stable")
            bins = packing[order]
            offsets = lengths_to_offsets(lengths[order])
            yield rows[order], pa.repeat(shard, len(rows)), bins, offsets[
                :-1
            ] - offsets[np.searchsorted(bins, bins)]
