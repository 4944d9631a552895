"""Find connected components of similar sets using size-banded tiles and bitmap signatures.

The caller assigns sets to *cells* (blocking keys) so that every candidate pair shares one. A cell is split into bands
by set size, and a band into tiles of bounded weight. Within a tile, popcounts of hashed bitmaps give an upper bound
on each overlap (Sandes, Teodoro and Melo, 2020), and only pairs that pass this filter are intersected. A tile emits
at most one edge per set instead of all matching pairs.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lanewise.llm.batches import Batches, map_batches, split_batches_by_key
from lanewise.llm.documents import semi_join_docs
from lanewise.llm.grouping import connected_components
from lanewise.operators.joins import lookup_join
from lanewise.session import get_shuffle_partitions
from lanewise.storage.scratch import checkpoint

# Approximate number of shingles per chunk of a band (4 MB). A tile contains one or two chunks.
CHUNK_WEIGHT = 1 << 19

# Fixed overhead added to each set's shingle count, which limits a chunk to about 500 sets.
_SET_WEIGHT = 1 << 10
# Up to this many chunks, comparing all pairs costs about as much as an extra pruning pass.
_FEW_CHUNKS = 4
_BITS_PER_SHINGLE = 4
_LINKS_PER_BATCH = 10_000
_BAND = ["cell", "band"]
_TILE = [*_BAND, "row", "column"]


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that pairs exactly at it compare without rounding error."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def similar_components(
    cells: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Return ``member`` and ``component`` for sets transitively linked by a Jaccard similarity of at least ``threshold``.

    ``cells`` has distinct rows of ``cell`` and ``member``; ``sets`` has each member's sorted, distinct, non-empty
    ``shingles``. ``cells`` may also have ``most_shared``, an upper bound on the shingles a member shares with any
    other. A component's id is its smallest member, which is itself omitted from the output.

    Each chunk is first compared with itself, in linear time overall, leaving a large cluster in one fragment per
    chunk. Rehashing the band into new chunks merges the fragments if their sets are mutually similar, and comparing
    all chunks with the largest fragment merges them if they only match a common original. Finally, chunks are
    compared pairwise wherever a new edge is still possible, so the result does not depend on the earlier passes.
    """
    if "most_shared" not in cells.columns:
        cells = cells.withColumn("most_shared", lit(None).cast("long"))
    sets = checkpoint(sets.select("member", "shingles")).rows
    banded = _assign_size_bands(_merge_cells(cells), sets, threshold, chunk_weight)
    assignments = checkpoint(banded, divided=count_if(col("chunks") > 1))
    diagonal_tiles = _build_intra_chunk_tiles(
        assignments.rows.withColumn("component", col("member"))
    )
    components = connected_components(_links(diagonal_tiles, sets, threshold))
    if not assignments.measures["divided"]:
        return components
    multi_chunk_rows = assignments.rows.filter(col("chunks") > 1)
    multi_chunk_sets = semi_join_docs(
        sets, multi_chunk_rows.select("member").distinct(), "member"
    )
    return _join_chunks(
        multi_chunk_rows, components, multi_chunk_sets, threshold, chunk_weight
    )


def _join_chunks(
    divided: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    chunk_weight: int,
) -> DataFrame:
    """Merge cross-chunk edges into ``components``. Each pass processes only the bands that meet its condition."""
    core_chunks = col("inner")
    non_core_chunks = col("outer")
    passes = {
        "second_deal": (
            partial(_build_intra_chunk_tiles, deal=1),
            non_core_chunks > _FEW_CHUNKS,
        ),
        "small_core": (
            partial(_build_cross_chunk_tiles, core_only=True),
            non_core_chunks > _FEW_CHUNKS * core_chunks,
        ),
        "rest": (_build_cross_chunk_tiles, non_core_chunks > 0),
    }
    pass_needed = {name: bool_or(condition) for name, (_, condition) in passes.items()}
    unresolved = None
    for name, (build_tiles, condition) in passes.items():
        unresolved = unresolved or checkpoint(
            _flag_core_sets(divided, components, chunk_weight), **pass_needed
        )
        if unresolved.measures[name]:
            new_edges = checkpoint(
                _links(build_tiles(unresolved.rows.filter(condition)), sets, threshold)
            )
            if new_edges.count:
                components = connected_components(new_edges.rows.union(components))
                unresolved = None
    return components


def _merge_cells(cells: DataFrame) -> DataFrame:
    """Merge each cell into the cell that is most often the minimum cell id of its members.

    A cluster of near-duplicates appears in many cells with almost the same members, and would be shuffled to each.
    Merging cells can only add candidate pairs, so no edge is lost.
    """
    with_min_cell = cells.withColumn(
        "first", F.min("cell").over(Window.partitionBy("member"))
    )
    votes = with_min_cell.groupBy("cell", "first").count()
    targets = votes.groupBy("cell").agg(
        F.max(struct("count", "first"))["first"].alias("target")
    )
    remapped = lookup_join(
        cells, targets.filter(col("target") != col("cell")), ["cell"], "left"
    )
    return remapped.select(
        coalesce("target", "cell").alias("cell"), "member", "most_shared"
    ).distinct()


def _assign_size_bands(
    cells: DataFrame, sets: DataFrame, threshold: Fraction, chunk_weight: int
) -> DataFrame:
    """Assign each set to its primary size band and the one below, since similar sets are at most one band apart.

    A pair is found in the primary band of its smaller set. A set is ``passive`` where it cannot be that smaller set,
    and is dropped from bands where even the smallest set is too large to match, given its maximum overlap.
    """
    size, min_size = col("size"), col("smallest")

    def may_match(other_size: Column) -> Column:
        max_overlap = least("most_shared", size)
        return (
            threshold.numerator + threshold.denominator
        ) * max_overlap >= threshold.numerator * (size + other_size)

    # The margin prevents rounding from putting sizes two bands apart when their ratio is exactly the threshold.
    primary_band = floor(log(size) / math.log(1.001 / threshold))
    with_size = cells.join(
        sets.select("member", F.size("shingles").cast("long").alias("size")), "member"
    )
    exploded = with_size.withColumn(
        "band", explode(array(primary_band, primary_band - 1))
    )
    derived_columns = {
        "weight": size + _SET_WEIGHT,
        "passive": (col("band") != primary_band) | ~may_match(size),
    }
    banded = checkpoint(exploded.withColumns(derived_columns)).rows
    min_sizes = (
        banded.filter(~col("passive"))
        .groupBy(*_BAND)
        .agg(F.min(size).alias("smallest"))
    )
    candidates = checkpoint(
        lookup_join(banded, min_sizes, _BAND).filter(
            (size >= min_size) & may_match(min_size)
        )
    ).rows
    bands = candidates.groupBy(*_BAND).agg(
        ceil(F.sum("weight") / chunk_weight).alias("chunks"), count("*").alias("n")
    )
    return lookup_join(candidates, bands.filter("n > 1"), _BAND).select(
        *_BAND, "member", "weight", "passive", "chunks"
    )


def _assign_chunk(num_chunks: Column, deal: int = 0) -> Column:
    return pmod(xxhash64(*_BAND, "member", lit(deal)), num_chunks)


def _build_intra_chunk_tiles(labelled: DataFrame, deal: int = 0) -> DataFrame:
    """Build one tile per chunk. ``deal`` salts the hash, so each value groups the sets differently."""
    chunk = _assign_chunk(col("chunks"), deal)
    return labelled.withColumns({"row": chunk, "column": chunk})


def _flag_core_sets(
    divided: DataFrame, components: DataFrame, chunk_weight: int
) -> DataFrame:
    """Return the sets of bands that could still yield new edges, with their ``component`` and an ``in_core`` flag.

    The core is the largest group by weight that needs no internal comparisons: one component, or all passive sets.
    ``inner`` is the number of chunks in the core, and ``outer`` the number in the rest of the band.
    """
    with_components = divided.join(components, "member", "left")
    labelled = checkpoint(
        with_components.withColumn("component", coalesce("component", "member"))
    ).rows
    groups = array_compact(
        array(col("component").cast("string"), when(col("passive"), "passive"))
    )
    weights = (
        labelled.withColumn("group", explode(groups))
        .groupBy(*_BAND, "group")
        .agg(F.sum("weight").alias("sum"))
    )
    total_weight = F.sum(when(col("group") != "passive", col("sum")))
    bands = weights.groupBy(*_BAND).agg(
        F.max(struct("sum", "group"))["group"].alias("core"),
        ceil(F.max("sum") / chunk_weight).alias("inner"),
        ceil((total_weight - F.max("sum")) / chunk_weight).alias("outer"),
    )
    unresolved = lookup_join(labelled, bands.filter(col("outer") > 0), _BAND)
    in_core = array_contains(groups, col("core")).alias("in_core")
    return unresolved.select(
        *_BAND, "member", "component", "chunks", "inner", "outer", in_core
    )


def _build_cross_chunk_tiles(
    unsettled: DataFrame, core_only: bool = False
) -> DataFrame:
    """Build tiles that pair each non-core set with every set in its band, or just the core if ``core_only`` is set.

    Non-core chunks are numbered first, and a tile of two chunks uses the lower chunk index as its row.
    """
    core_chunks = col("inner")
    non_core_chunks = col("outer")
    in_core = col("in_core")
    chunk = when(in_core, non_core_chunks + _assign_chunk(core_chunks)).otherwise(
        _assign_chunk(non_core_chunks)
    )
    first_partner = when(~in_core & lit(core_only), non_core_chunks).otherwise(0)
    partner_chunks = sequence(
        first_partner,
        when(in_core, non_core_chunks).otherwise(non_core_chunks + core_chunks) - 1,
    )
    paired = unsettled.withColumn("partner", explode(partner_chunks))
    return paired.withColumns(
        {"row": least(chunk, "partner"), "column": greatest(chunk, "partner")}
    )


def _links(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    with_shingles = tiles.join(sets, "member").select(*_TILE, "component", "shingles")
    partitioned = with_shingles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE
    ).sortWithinPartitions(*_TILE)
    return map_batches(
        partitioned, partial(_link_tiles, threshold), "member long, other long"
    )


def _link_tiles(threshold: Fraction, batches: Batches) -> Iterator[tuple]:
    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_batches in groupby(
            split_batches_by_key(batches, _TILE), key=itemgetter(0)
        ):
            sets, labels = [], []
            for _, batch in tile_batches:
                sets += [shingles.values.to_numpy() for shingles in batch["shingles"]]
                labels += batch["component"].to_pylist()
            merged_labels = merge_similar(sets, np.array(labels), threshold)
            yield from {
                (old, new)
                for old, new in zip(labels, merged_labels.tolist())
                if old != new
            }

    return (tuple(zip(*edges)) for edges in batched(iter_edges(), _LINKS_PER_BATCH))


def merge_similar(
    sets: list[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a tile's component labels after merging every similar pair of sets under the smaller label."""
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = build_bitmaps(sets)
    numerator = threshold.numerator
    scale = threshold.numerator + threshold.denominator
    for index, shingles in enumerate(sets[:-1]):
        others = index + 1 + np.flatnonzero(labels[index + 1 :] != labels[index])
        size_sums = sizes[index] + sizes[others]
        for other in others[
            scale * overlap_upper_bounds(bitmaps, sizes, index, others)
            >= numerator * size_sums
        ].tolist():
            min_label, max_label = sorted((labels[index], labels[other]))
            if min_label != max_label and scale * _overlap(
                shingles, sets[other]
            ) >= numerator * (sizes[index] + sizes[other]):
                labels[labels == max_label] = min_label
    return labels


def build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, in which each shingle toggles the bit it hashes to."""
    num_bits = 64 * math.ceil(_BITS_PER_SHINGLE * max(map(len, sets)) / 64)
    return np.array(
        [
            np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) & 1)
            for shingles in sets
        ]
    ).view("u8")


def overlap_upper_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, index: int, others: np.ndarray
) -> np.ndarray:
    """Return upper bounds on a set's overlap with each of ``others``. Each differing bit implies an unshared shingle."""
    hamming_distances = np.bitwise_count(bitmaps[others] ^ bitmaps[index]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (sizes[index] + sizes[others] - hamming_distances) // 2,
        np.minimum(sizes[index], sizes[others]),
    )


def _overlap(shingles: np.ndarray, other: np.ndarray) -> int:
    return np.count_nonzero(
        other.take(other.searchsorted(shingles), mode="clip") == shingles
    )
