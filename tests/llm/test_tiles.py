"""Tests that the tiled similarity join handles a large cluster without comparing every pair of chunks."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from lanewise.llm import tiles
from lanewise.session import create_small_dataframe
from tests.comparing import assert_same_rows

MEMBERS, SIZE = 2000, 70
# Each chunk holds about 20 sets, so the cluster spans about 100 chunks.
CHUNK_WEIGHT = 22_000


def variant(member, num_changes):
    """Return the shingle set of member 0 with `num_changes` shingles replaced by new ones."""
    shared_shingles = random.Random(member).sample(range(SIZE), SIZE - num_changes)
    return sorted(
        [*shared_shingles, *range(member * SIZE, member * SIZE + num_changes)]
    )


@pytest.mark.parametrize(
    "changes, trips_per_set",
    [
        pytest.param(2, 4, id="similar to each other"),
        pytest.param(10, 12, id="similar only to their original"),
    ],
)
def test_large_cluster_has_bounded_replication_across_tiles(
    spark, monkeypatch, changes, trips_per_set
):
    cluster = {
        member: variant(member, changes if member else 0) for member in range(MEMBERS)
    }
    non_matches = {
        member: variant(member, SIZE // 2) for member in (MEMBERS + 1, MEMBERS + 2)
    }
    # This set matches only member 7, with a similarity exactly at the threshold.
    boundary_match = {
        MEMBERS: [*cluster[7][10:], *range(MEMBERS * SIZE, MEMBERS * SIZE + 10)]
    }
    records = [
        {"member": member, "shingles": shingles}
        for member, shingles in (cluster | non_matches | boundary_match).items()
    ]
    sets_df = create_small_dataframe(
        spark, "member long, shingles array<long>", records
    )
    tile_row_counts, original_links = [], tiles._links

    def links_spy(df, *args):
        tile_row_counts.append(df.count())
        return original_links(df, *args)

    monkeypatch.setattr(tiles, "_links", links_spy)
    cells_df = sets_df.select(lit(0).alias("cell"), "member")
    components_df = tiles.similar_components(
        cells_df, sets_df, Fraction(3, 4), CHUNK_WEIGHT
    )
    assert_same_rows(components_df, [(member, 0) for member in range(1, MEMBERS + 1)])
    assert sum(tile_row_counts) <= trips_per_set * len(records), tile_row_counts
