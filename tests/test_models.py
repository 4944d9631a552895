"""Evaluate models on holdout data or against reference solutions."""

import random
import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lanewise import examples
from lanewise.models.end_effects import adjusted_lead_times
from lanewise.models.forecast import (
    LatenessModel,
    LeadTimeModel,
    RangeModel,
    build_training_data,
)
from lanewise.models.new_lanes import NewLaneModel, supplier_lane_medians
from lanewise.models.service_classes import cluster_lanes
from lanewise.plans import learning
from lanewise.plans.shared_sql import DAYS_TO, LANE_KEYS, USABLE
from lanewise.session import create_small_dataframe
from lanewise.sources.tables import read_open_orders, read_usable_deliveries
from lanewise.storage.versioned import load_table, load_tables
from lanewise.streaming.jobs_sql import STREAM_ORDER_MATCHING
from tests.building import (
    delivery,
    generate_patterned_tables,
    make_usable_deliveries,
    write_tables,
)
from tests.comparing import assert_same_rows, connect_duckdb

TRAINING_SQL = f"(SELECT * FROM {USABLE} WHERE received < TIMESTAMP '2024-05-01')"
HOLDOUT_SQL = f"(SELECT {LANE_KEYS}, item_guid, ordered, lead FROM {USABLE} WHERE received >= TIMESTAMP '2024-05-01')"
SUPPLIER_LANES_SQL = f"""
SELECT fabricator_guid, warehouse_guid, median(lead) FROM {USABLE} WHERE is_from_supplier = 1 GROUP BY ALL"""


@pytest.fixture(scope="module", params=["sample", "patterned"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(
        tmp_path_factory.mktemp("patterned"), **generate_patterned_tables()
    )


def query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def query_training_leads(data_dir):
    return dict(
        query(
            data_dir,
            f"SELECT is_from_supplier, list(lead) FROM {TRAINING_SQL} GROUP BY ALL",
        )
    )


def area_under_curve(pdf):
    late_scores = pdf.risk[pdf.late].to_numpy()
    on_time_scores = pdf.risk[~pdf.late].to_numpy()
    return np.mean(np.sign(late_scores[:, None] - on_time_scores) + 1) / 2


def test_lead_time_model_beats_channel_median_baseline(spark, data_dir, out):
    predictions_df = examples.lead_time_model(spark, data_dir, out.path)
    assert_same_rows(
        predictions_df.drop("predicted_days"), query(data_dir, HOLDOUT_SQL)
    )
    pdf = predictions_df.toPandas()
    medians = {
        channel: np.median(leads)
        for channel, leads in query_training_leads(data_dir).items()
    }
    mae = (pdf.lead - pdf.predicted_days).abs().mean()
    baseline_mae = (pdf.lead - pdf.is_from_supplier.map(medians)).abs().mean()
    assert pdf.predicted_days.min() >= 1 and mae <= 0.75 * baseline_mae
    assert_same_rows(load_table(out / "scores"), [(len(pdf), mae, baseline_mae)])

    orders_df = read_open_orders(spark, data_dir)
    scored_orders_df = LeadTimeModel.from_tables(load_tables(out / "model")).predict(
        orders_df
    )
    assert (
        scored_orders_df.where("predicted_days between 1 and 1000").count()
        == orders_df.count()
    )


def test_range_model_is_calibrated_and_beats_channel_percentile_baseline(
    spark, data_dir, out
):
    predictions_df = examples.range_quantile_model(spark, data_dir, out.path)
    assert_same_rows(
        predictions_df.drop("days_from", "days_to"), query(data_dir, HOLDOUT_SQL)
    )
    pdf = predictions_df.toPandas()
    training_leads = query_training_leads(data_dir)
    expected_scores = []
    assert ((pdf.days_from >= 1) & (pdf.days_from <= pdf.days_to)).all()
    for channel, quantiles in {1: (0.5, 0.9), 0: (0.3, 0.7)}.items():
        channel_pdf = pdf[pdf.is_from_supplier == channel]
        for bound, quantile in zip(
            (channel_pdf.days_from, channel_pdf.days_to), quantiles
        ):
            pinball_loss, baseline_loss = (
                np.maximum(
                    quantile * (channel_pdf.lead - pred),
                    (quantile - 1) * (channel_pdf.lead - pred),
                ).mean()
                for pred in (bound, np.quantile(training_leads[channel], quantile))
            )
            coverage = (channel_pdf.lead <= bound).mean()
            assert (
                (channel_pdf.lead < bound).mean() <= quantile + 0.1
                and coverage >= quantile - 0.1
                and pinball_loss < baseline_loss
            )
            expected_scores.append(
                (
                    channel,
                    round(quantile * 100),
                    len(channel_pdf),
                    coverage,
                    pinball_loss,
                    baseline_loss,
                )
            )
    assert_same_rows(load_table(out / "scores"), expected_scores)


def test_risk_ranks_late_deliveries_first(spark, data_dir, out):
    predictions_df = examples.late_delivery_classifier(spark, data_dir, out.path)
    bounds_sql = f"(SELECT {LANE_KEYS}, round({DAYS_TO}, 6) AS bound FROM {TRAINING_SQL} GROUP BY {LANE_KEYS})"
    expected = query(
        data_dir,
        f"SELECT held.*, lead > bound FROM {HOLDOUT_SQL} held JOIN {bounds_sql} USING ({LANE_KEYS})",
    )
    assert_same_rows(predictions_df.drop("risk"), expected)
    pdf = predictions_df.toPandas()
    auc = area_under_curve(pdf)
    assert pdf.risk.between(0, 1).all() and auc >= 0.6
    assert pdf.risk.mean() == pytest.approx(pdf.late.mean(), abs=0.05)
    assert load_table(out / "scores").first().area_under_curve == pytest.approx(
        auc, abs=1e-3
    )


def test_open_order_risks_predict_late_deliveries_in_feed(spark, data_dir):
    risks_pdf = examples.open_order_risks(spark, data_dir).toPandas()
    assert len(risks_pdf) == read_open_orders(spark, data_dir).count()
    assert (
        risks_pdf.risk.isna() == (risks_pdf.days_to.isna() | risks_pdf.age_days.isna())
    ).all()
    assert (risks_pdf.risk[risks_pdf.age_days > risks_pdf.days_to] == 1).all()

    outcomes_pdf = (
        connect_duckdb(data_dir)
        .sql(f"SELECT * FROM ({STREAM_ORDER_MATCHING}) WHERE lead IS NOT NULL")
        .df()
    )
    not_overdue_pdf = (
        risks_pdf[risks_pdf.age_days <= risks_pdf.days_to]
        .merge(outcomes_pdf)
        .assign(late=lambda pdf: pdf.lead > pdf.days_to)
    )
    assert (
        not_overdue_pdf.risk.between(0, 1).all()
        and area_under_curve(not_overdue_pdf) >= 0.65
    )
    assert not_overdue_pdf.risk.mean() == pytest.approx(
        not_overdue_pdf.late.mean(), abs=0.1
    )


@pytest.mark.parametrize(
    "job", [examples.range_quantile_model, examples.late_delivery_classifier]
)
def test_holdout_lead_times_do_not_leak_into_predictions(spark, tmp_path, job):
    training_rows = [
        delivery(f"2024-04-{day:02}T12:00:00", 3 + day % 4) for day in range(1, 29)
    ]
    order_overrides = [
        {},
        {"item": None},
        {"origin": "new", "destination": "newer"},
        {"origin": "W2", "channel": 0},
    ]

    def predict_holdout(received_at):
        holdout_rows = [
            delivery(received_at, date_orders="2024-05-02T00:00:00", **overrides)
            for overrides in order_overrides
        ]
        data_dir = write_tables(
            tmp_path / received_at[:10], delivery_history=training_rows + holdout_rows
        )
        return job(spark, data_dir).drop("lead", "late")

    short_lead_df = predict_holdout("2024-05-04T00:00:00")
    long_lead_df = predict_holdout("2024-06-30T00:00:00")
    assert_same_rows(short_lead_df, long_lead_df)
    assert np.isfinite(short_lead_df.toPandas().iloc[:, -1]).all()


def make_high_volume_lanes(spark):
    """Generate many usable deliveries across a few lanes with long synthetic identifiers."""

    def build_guid_expr(column):
        return (
            " || ".join(f"sha2('{column}{part}' || id % 100, 512)" for part in range(2))
            + f" AS {column}"
        )

    return spark.range(40_000).selectExpr(
        build_guid_expr("fabricator_guid"),
        build_guid_expr("warehouse_guid"),
        "1 AS is_from_supplier",
        "string(id DIV 100) AS item_guid",
        "TIMESTAMP_NTZ '2024-04-01 00:00:00' AS date_orders",
        "TIMESTAMP_NTZ '2024-04-09 00:00:00' AS date_receipt",
        "1 + id % 100 % 7 AS lead",
    )


def test_training_rows_join_item_effects_once_without_lane_guids(
    spark, configure, plans_run
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    training_data = build_training_data(
        make_high_volume_lanes(spark), datetime(2024, 5, 1)
    )
    plans = plans_run(lambda: RangeModel.fit(training_data).errors.collect())
    shuffle_inputs = [
        set(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)) for plan in plans
    ]
    training_shuffles = [
        columns
        for inputs in shuffle_inputs
        for columns in inputs
        if "item_guid" in columns and "log_lead" in columns
    ]
    assert sorted("fabricator_guid" in columns for columns in training_shuffles) == [
        False,
        True,
        True,
    ]


def test_upper_bound_and_lane_effect_lookups_share_one_shuffle(
    spark, configure, bytes_shuffled
):
    orders_df = make_high_volume_lanes(spark)
    model = LatenessModel.fit(build_training_data(orders_df, datetime(2024, 5, 1)))
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})

    def measure_shuffle_bytes(predict):
        return bytes_shuffled(
            lambda: predict(orders_df).write.format("noop").mode("append").save()
        )

    assert (
        0
        < measure_shuffle_bytes(model.predict)
        < 1.2 * measure_shuffle_bytes(model.ranges.predict)
    )


def test_unseen_lane_estimates_beat_global_median_baseline(spark, data_dir, out):
    estimates_df = learning.unseen_lane_estimates(spark, data_dir, out.path)
    assert_same_rows(
        estimates_df.drop("estimated_days"), query(data_dir, SUPPLIER_LANES_SQL)
    )
    pdf = estimates_df.toPandas()
    mae, baseline_mae = (
        (pdf.actual_days - pred).abs().mean()
        for pred in (pdf.estimated_days, pdf.actual_days.median())
    )
    assert pdf.estimated_days.min() >= 1 and mae <= 0.8 * baseline_mae
    assert_same_rows(load_table(out / "scores"), [(len(pdf), mae, baseline_mae)])

    unseen_lane_df = spark.sql(
        "SELECT 'new' AS fabricator_guid, 'newer' AS warehouse_guid"
    )
    estimate = (
        NewLaneModel.from_tables(load_tables(out / "model"))
        .predict(unseen_lane_df)
        .first()
        .estimated_days
    )
    assert pdf.actual_days.quantile(0.25) < estimate < pdf.actual_days.quantile(0.75)


def test_predict_as_new_excludes_target_lane_history(spark, awkward_dir):
    lanes_df = supplier_lane_medians(read_usable_deliveries(spark, awkward_dir))
    is_target_lane = (col("fabricator_guid") == "S1") & (col("warehouse_guid") == "W1")
    perturbed_df = lanes_df.withColumn(
        "actual_days", when(is_target_lane, 500.0).otherwise(col("actual_days"))
    )
    original_model = NewLaneModel.fit(lanes_df)
    perturbed_model = NewLaneModel.fit(perturbed_df)
    target_df = lanes_df.where(is_target_lane)
    assert_same_rows(
        original_model.predict_as_new(target_df),
        perturbed_model.predict_as_new(target_df),
    )
    assert (
        perturbed_model.predict(target_df).first().estimated_days
        > original_model.predict(target_df).first().estimated_days
    )


def assert_minimises_objective(adjusted_df, lanes):
    endpoints = sorted(
        {
            endpoint
            for src, dst, _ in lanes
            for endpoint in (("origin", src), ("destination", dst))
        }
    )
    design = np.array(
        [
            [
                endpoint in (("origin", src), ("destination", dst))
                for endpoint in endpoints
            ]
            for src, dst, _ in lanes
        ],
        float,
    )
    days = np.array([days for _, _, days in lanes])
    ridge_solution = days.mean() + np.linalg.solve(
        design.T @ design + np.eye(len(endpoints)), design.T @ (days - days.mean())
    )
    rows = sorted(adjusted_df.collect())
    assert [row[:3] for row in rows] == [
        (*endpoint, count) for endpoint, count in zip(endpoints, design.sum(axis=0))
    ]
    assert [row.adjusted_days for row in rows] == pytest.approx(
        ridge_solution, rel=1e-3
    )


def test_endpoint_effects_match_ridge_solution(spark, data_dir):
    assert_minimises_objective(
        learning.supplier_destination_effects(spark, data_dir),
        query(data_dir, SUPPLIER_LANES_SQL),
    )


def test_endpoint_effects_on_disconnected_components_without_broadcasts(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lanes = [
        (f"S{src}", f"W{dst}", 1.0 + src * dst % 7)
        for src in range(30)
        for dst in range(20)
    ]
    lanes += [("W1", "S1", 400.0), ("alone", "apart", 1.0)]
    columns = ["fabricator_guid", "warehouse_guid", "actual_days"]
    schema = "fabricator_guid string, warehouse_guid string, actual_days double"
    assert_minimises_objective(
        adjusted_lead_times(
            create_small_dataframe(
                spark, schema, [dict(zip(columns, lane)) for lane in lanes]
            )
        ),
        lanes,
    )


def test_lane_clusters_are_converged_deterministic_kmeans_solution(
    spark, data_dir, out, configure
):
    deciles = [level / 10 for level in range(1, 10)]
    sql = f"SELECT {LANE_KEYS}, quantile_cont(lead, {deciles}) FROM {USABLE} GROUP BY ALL HAVING count(*) >= 10"
    expected = sorted(query(data_dir, sql))
    rows = sorted(learning.lane_profile_clusters(spark, data_dir, out.path).collect())
    assert_same_rows(
        [row[:5] for row in rows],
        [(*lane, profile[4], profile[8]) for *lane, profile in expected],
    )

    profiles = np.array([row[-1] for row in expected])
    clusters = np.array([row.cluster for row in rows])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert list(centroids[:, 4]) == sorted(centroids[:, 4])
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()
    assert np.allclose(
        [row.centre for row in sorted(load_table(out / "centres").collect())], centroids
    )

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert sorted(learning.lane_profile_clusters(spark, data_dir).collect()) == rows


@pytest.mark.parametrize(
    "leads, expected",
    [
        ([9, 2, 2, 5], [2, 0, 0, 1]),
        ([1] * 40 + [2, 30, 300, 3_000, 30_000], [0] * 41 + [1, 2, 3, 4]),
    ],
)
def test_cluster_lanes_with_few_distinct_profiles(spark, leads, expected):
    rows = [
        delivery(lead=lead, origin=f"S{index:02}") for index, lead in enumerate(leads)
    ]
    assignments_df, _ = cluster_lanes(
        make_usable_deliveries(spark, rows), classes=5, min_deliveries=1
    )
    assert [row.cluster for row in sorted(assignments_df.collect())] == expected


@pytest.fixture(scope="module")
def shifting_dir(spark, tmp_path_factory):
    """Write one year of receipts for lanes with a known median lead time on each order date."""
    median_lead_by_origin = {
        "jumps": lambda day: 10 if day < 200 else 16,
        "goes and returns": lambda day: 12 if 100 <= day < 250 else 25,
        "holiday": lambda day: 13 if 170 <= day < 190 else 10,
        "mistyped year": lambda day: 375 if day in (50, 51) else 10,
        **{
            f"steady {level}": lambda day, level=level: level
            for level in (2, 5, 10, 30, 60, 90)
        },
    }
    rng = random.Random(0)
    start = datetime(2023, 1, 1, 12)
    rows = []
    for origin, get_median_lead in median_lead_by_origin.items():
        for day in range(-200, 365):
            lead = max(1, round(get_median_lead(day) * rng.lognormvariate(0, 0.25)))
            if 0 <= day + lead < 365:
                rows += [
                    delivery((start + timedelta(day + lead)).isoformat(), lead, origin)
                ] * rng.randrange(1, 9)
    # Add synthetic invalid rows and outlier dates.
    rows += [
        delivery(None, date_orders="never"),
        delivery(origin=None),
        delivery(origin="jumps", lead=-5),
    ]
    rows += [
        delivery(f"{year}-01-01T00:00:00", origin="steady 90") for year in (1923, 2099)
    ]
    return write_tables(tmp_path_factory.mktemp("shifting"), delivery_history=rows)


def test_change_point_detection_finds_only_sustained_level_shifts(spark, shifting_dir):
    change_points = sorted(learning.lane_change_points(spark, shifting_dir).collect())
    assert [(row.fabricator_guid, row.is_latest) for row in change_points] == [
        ("goes and returns", False),
        ("goes and returns", True),
        ("jumps", True),
    ]
    assert [
        (row.change_date - date(2023, 1, 1)).days for row in change_points
    ] == pytest.approx([100, 250, 200], abs=4)
    assert [row.days_before for row in change_points] == pytest.approx(
        [25, 12, 10], abs=1.5
    )
    assert [row.days_after for row in change_points] == pytest.approx(
        [12, 25, 16], abs=1.5
    )


def test_current_level_ranges_exclude_stale_history(spark, shifting_dir):
    ranges = {
        row.fabricator_guid: row
        for row in learning.current_level_ranges(spark, shifting_dir).collect()
    }
    assert {origin for origin, row in ranges.items() if row.ordered_since} == {
        "jumps",
        "goes and returns",
    }
    deliveries = query(
        shifting_dir, f"SELECT fabricator_guid, ordered::DATE, lead FROM {USABLE}"
    )
    assert len(ranges) == 10
    for origin, row in ranges.items():
        leads = [
            lead
            for src, order_date, lead in deliveries
            if src == origin and order_date >= (row.ordered_since or date.min)
        ]
        assert row[-3:] == pytest.approx((len(leads), *np.percentile(leads, [50, 90])))
