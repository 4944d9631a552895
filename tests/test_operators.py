"""Test the generic operators against reference implementations and under data skew."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from lanewise.operators.copies import repeat_rows, surplus
from lanewise.operators.inspection import sample_groups, sample_rows, with_sampling_key
from lanewise.operators.joins import combine_measures, lookup_join, lookup_join_many
from lanewise.operators.percentiles import (
    compute_high_cardinality_percentiles,
    compute_percentile_levels,
)
from lanewise.plans import inspection
from lanewise.session import create_small_dataframe
from lanewise.sources.tables import read_table
from lanewise.storage.scratch import checkpoint
from tests.comparing import assert_same_rows, collect_rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key and a quarter have a null key."""
    return spark.range(0, 40_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 1, if(id % 4 = 1, null, id)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(
    spark, configure, skewed, how
):
    configure(NO_BROADCAST_CONF)
    lookup_df = spark.range(30_000).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.75 * largest_task_share(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("other", ["id", "string(id)"])
def test_hot_key_within_one_input_partition_is_split(spark, configure, other):
    configure(NO_BROADCAST_CONF)
    df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "if(id < 20000, 1, id) AS key", f"{other} AS other"
    )
    joined_df = lookup_join(
        df, spark.range(40_000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    assert joined_df.count() == 40_000 and largest_task_share(joined_df) < 0.25


def test_hot_keys_for_all_lookups_are_detected_in_one_pass(
    spark, configure, plans_run, skewed
):
    configure(NO_BROADCAST_CONF)
    df = skewed.selectExpr("key", "key % 3 AS kind")
    lookup_df = spark.range(9).selectExpr("id AS key", "id % 3 AS kind")
    join_key_sets = [["key"], ["kind"], ["key", "kind"], ["key"]]
    count_tables = [
        checkpoint(lookup_df.groupBy(*keys).agg(F.count("*").alias(f"n{n}")))
        for n, keys in enumerate(join_key_sets)
    ]
    lookups = list(zip(count_tables, join_key_sets))
    assert len(plans_run(lambda: lookup_join_many(df, lookups, "left"))) == 1
    assert (
        lookup_join_many(df, lookups, "left")
        .filter("key = 1 AND n0 + n1 + n2 + n3 = 6")
        .count()
        == 20_000
    )


def test_partitions_stay_balanced_across_chained_lookups(spark, configure, skewed):
    configure(NO_BROADCAST_CONF)
    lookups = [
        (
            checkpoint(spark.range(9).selectExpr("id AS key", f"id AS value_{n}")),
            ["key"],
        )
        for n in range(8)
    ]
    joined_df = lookup_join_many(skewed, lookups, "left")
    assert (
        joined_df.filter("value_7 = 1").count() == 20_000
        and largest_task_share(joined_df) < 0.3
    )


@pytest.mark.parametrize(
    "limit, broadcast", [("1MB", True), ("1k", False), ("-1", False)]
)
def test_lookup_respects_broadcast_threshold(
    spark, configure, capsys, skewed, limit, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "left").explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == broadcast


def test_combine_measures_keeps_keys_of_first_table(spark):
    measure_dfs = [
        spark.range(start, start + 2).withColumn(f"from_{start}", lit(start))
        for start in (1, 0, 2)
    ]
    assert_same_rows(
        combine_measures(measure_dfs, ["id"]), [(1, 1, 0, None), (2, 1, None, 2)]
    )


def test_surplus_matches_except_all(spark):
    rng = random.Random(0)
    left_df, right_df = (
        create_small_dataframe(
            spark,
            "a int, b int",
            [dict(zip("ab", rng.choices([None, 1, 2], k=2))) for _ in range(60)],
        )
        for _ in range(2)
    )
    assert_same_rows(surplus(left_df, right_df), left_df.exceptAll(right_df))


@pytest.mark.parametrize("candidates", [10, 30_000])
def test_surplus_shuffles_only_row_hashes_of_right_side(
    spark, configure, plans_run, candidates
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    left_df = spark.range(-3, candidates).selectExpr("id", "repeat(id, 50) AS note")
    right_df = spark.range(50_000).selectExpr("id", "repeat(id, 50) AS note")
    assert surplus(left_df, right_df).count() == 3
    right_note_attr = re.search(
        r"note#\d+", right_df._jdf.queryExecution().analyzed().toString()
    )[0]
    plan_nodes = [
        node
        for plan in plans_run(lambda: surplus(left_df, right_df))
        for node in plan.split("\n\n")
    ]
    exchange_nodes = [
        node for node in plan_nodes if re.match(r"\s*\(\d+\) Exchange", node)
    ]
    assert exchange_nodes and not any(
        right_note_attr in node for node in exchange_nodes
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_counts = [
        {"row": "many", "times": 10_001},
        {"row": "one", "times": 1},
        {"row": "none", "times": 0},
    ]
    repeated_df = repeat_rows(
        create_small_dataframe(spark, "row string, times bigint", repeat_counts),
        "times",
        rows_per_task=1_000,
    )
    assert Counter(collect_rows(repeated_df)) == {("many",): 10_001, ("one",): 1}
    assert largest_task_share(repeated_df) < 0.25


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    groups=st.lists(
        st.lists(st.integers(-5, 400), min_size=1, max_size=30), min_size=1, max_size=10
    ),
    levels=st.lists(st.floats(0, 100), min_size=1, max_size=4),
)
def test_percentile_levels_match_numpy(spark, groups, levels):
    rows = [
        {"key": key, "lead": lead} for key, leads in enumerate(groups) for lead in leads
    ]
    deliveries_df = create_small_dataframe(
        spark, "key int, lead bigint", [*rows, {"lead": 1}, {"key": 0}]
    )
    expected = [
        (key, level, len(leads), float(np.percentile(leads, level)))
        for key, leads in enumerate(groups)
        for level in levels
    ]
    assert_same_rows(
        compute_percentile_levels(deliveries_df, ["key"], levels), expected
    )


def test_high_cardinality_percentiles_match_numpy_across_magnitudes(spark):
    rng = random.Random(0)
    groups = [
        [rng.randrange(-(2**bits), 2**bits) for _ in range(size)]
        for bits in (1, 10, 16, 17, 32, 33, 50)
        for size in (1, 2, 3, 100, 501)
    ]
    rows = [
        {"key": key, "value": value}
        for key, values in enumerate(groups)
        for value in values
    ]
    levels = {"least": 0, "median": 50, "p99": 99, "most": 100}
    actual_df = compute_high_cardinality_percentiles(
        create_small_dataframe(spark, "key int, value bigint", rows),
        ["key"],
        "value",
        **levels,
    )
    expected = [
        (key, *np.percentile(values, list(levels.values())).tolist())
        for key, values in enumerate(groups)
    ]
    assert_same_rows(actual_df, expected)


def test_sample_has_requested_size_and_depends_only_on_data_and_seed(
    spark, awkward_dir
):
    history_df = read_table(spark, awkward_dir, "delivery_history")
    sample = Counter(collect_rows(inspection.row_sample(spark, awkward_dir)))
    assert sample.total() == 10 and sample <= Counter(collect_rows(history_df))
    assert sample == Counter(
        collect_rows(
            sample_rows(with_sampling_key(history_df, seed=42).repartition(7), 10)
        )
    )
    assert sample != Counter(
        collect_rows(sample_rows(with_sampling_key(history_df, seed=43), 10))
    )


def test_sample_of_small_table_returns_all_rows(spark):
    df = create_small_dataframe(
        spark, "a string, b string", [{"a": "x"}, {"b": "x"}, {}, {}, {"a": "x"}]
    )
    assert_same_rows(sample_rows(with_sampling_key(df, seed=1), 10), df)


def test_stratified_sample_covers_every_lane(spark, awkward_dir):
    history_rows = [
        row
        for row in collect_rows(read_table(spark, awkward_dir, "delivery_history"))
        if None not in row[3:6:2]
    ]
    lane_sizes = Counter(row[3:6:2] for row in history_rows)
    sampled_rows = collect_rows(inspection.lane_samples(spark, awkward_dir))
    assert Counter(row[3:6:2] for row in sampled_rows) == {
        lane: min(size, 5) for lane, size in lane_sizes.items()
    }
    assert all(row[-1] == lane_sizes[row[3:6:2]] for row in sampled_rows)
    assert Counter(row[:-1] for row in sampled_rows) <= Counter(history_rows)


def test_duplicate_rows_are_sampled_with_equal_probability(spark, out):
    num_groups = 4_000
    df = spark.range(num_groups).selectExpr(
        "id", "explode(array(0, 0, 0, 0, 0, 0, 1, 2, 3, 4)) AS value"
    )
    df.write.parquet(out.path)
    sampled_rows = collect_rows(
        sample_groups(
            with_sampling_key(spark.read.parquet(out.path), seed=1), ["id"], 3
        )
    )
    duplicate_histogram = Counter(
        Counter(group for group, value, _ in sampled_rows if value == 0).values()
    )
    hypergeometric_pmf = {1: 36 / 120, 2: 60 / 120, 3: 20 / 120}
    assert {
        count: freq / num_groups for count, freq in duplicate_histogram.items()
    } == pytest.approx(hypergeometric_pmf, abs=0.03)
    unique_value_counts = Counter(value for _, value, _ in sampled_rows if value)
    assert [
        freq / num_groups for freq in unique_value_counts.values()
    ] == pytest.approx([0.3] * 4, abs=0.03)
