"""Ad hoc analyses of individual lanes and suppliers, run on raw data without the reports' cleaning rules.

Lanes are selected by ``origin`` and optional ``destinations``, or else by the ``watched_lanes`` table. Studies
that read the CSV export quarantine its malformed lines. New output replaces the previous run's only once it is
fully written; use :func:`~lanewise.storage.versioned.current_folders` to locate it.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lanewise.operators import lane_studies
from lanewise.operators.prepare import (
    filter_by_channel,
    parse_times,
    with_channel,
    with_published_names,
)
from lanewise.rules import SUPPLIER
from lanewise.schemas import LANE_COLUMNS
from lanewise.session import run_concurrently
from lanewise.sinks.files import (
    read_csv,
    read_split_documents,
    write_csv,
    write_split_documents,
)
from lanewise.sinks.quarantine import quarantining
from lanewise.sources.csv_export import parse_deliveries, find_malformed_lines
from lanewise.sources.tables import read_table
from lanewise.storage.location import Location
from lanewise.storage.scratch import checkpoint, resolve_workspace
from lanewise.storage.versioned import new_export

_CSV_HEADER = {"is_from_supplier": "IsFromSupplier"}
_FIGURE_KEYS = ["warehouse_guid", "warehouse_id", "IsFromSupplier"]


def lane_study_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    origin: str,
    destinations: Sequence[str] = (),
) -> DataFrame:
    """Export an origin's lane extracts, deciles and drill-down, and return their metrics in long format.

    The CSV export is parsed once for all three outputs. The drill-down ignores the ``destinations`` filter.
    """
    out = resolve_workspace(spark, out_dir)
    with _open_csv_deliveries(data_dir, out) as deliveries:
        origin_df = checkpoint(
            lane_studies.between(deliveries, origin).drop("item_id", "item_charac_id")
        ).rows
        lanes_df = lane_studies.between(origin_df, origin, destinations)
        exports = (
            (_export_extract, lanes_df),
            (_export_deciles, lanes_df),
            (_export_drilldown, origin_df),
        )
        extract, deciles, drilldown = run_concurrently(
            spark, *[partial(export_fn, df, out) for export_fn, df in exports]
        )
    by_destination = drilldown.withColumns(
        {"warehouse_guid": col("PlacementToId"), "warehouse_id": lit(None)}
    )
    metric_dfs = [
        _unpivot_measures(
            "extract",
            extract.groupBy(*_FIGURE_KEYS).agg(count("*").cast("double").alias("rows")),
            ["rows"],
        ),
        _unpivot_measures("deciles", deciles, list(lane_studies.DECILES)),
        _unpivot_measures("drilldown", by_destination, ["DaysFrom", "DaysTo", "mean"]),
    ]
    return reduce(DataFrame.union, metric_dfs)


def lane_deciles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    origin: str | None = None,
    destinations: Sequence[str] = (),
    watched_only: bool = False,
) -> DataFrame:
    """Export lead-time deciles for all or selected lanes, to help choose percentiles for delivery promises."""
    out = resolve_workspace(spark, out_dir)
    with _open_csv_deliveries(data_dir, out) as deliveries:
        if watched_only:
            deliveries = lane_studies.filter_by_lanes(
                deliveries, read_table(spark, data_dir, "watched_lanes")
            )
        return _export_deciles(
            lane_studies.between(deliveries, origin, destinations), out
        )


def lane_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    origin: str | None = None,
    destinations: Sequence[str] = (),
) -> DataFrame:
    """Export all deliveries on the selected lanes, with their elapsed time, as CSV partitioned by lane."""
    out = resolve_workspace(spark, out_dir)
    with _open_csv_deliveries(data_dir, out) as deliveries:
        if origin is None and not destinations:
            deliveries = lane_studies.filter_by_lanes(
                deliveries, read_table(spark, data_dir, "watched_lanes")
            )
        return _export_extract(
            lane_studies.between(deliveries, origin, destinations), out
        )


def self_lane_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead-time ranges for feed deliveries from a warehouse to itself, which the reports exclude."""
    deliveries = parse_times(
        with_channel(read_table(spark, data_dir, "feed_deliveries"))
    )
    return with_published_names(lane_studies.self_lane_ranges(deliveries))


def raw_supplier_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return median, p90 and mean lead time per supplier lane, without the chart's cleaning and ordering rules."""
    with _open_csv_deliveries(
        data_dir, resolve_workspace(spark, out_dir)
    ) as deliveries:
        return with_published_names(
            lane_studies.supplier_grid(_filter_supplier_deliveries(deliveries))
        )


def supplier_drilldown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    origin: str | None = None,
) -> DataFrame:
    """Export each selected supplier's lead times by destination as one JSON document in split layout."""
    out = resolve_workspace(spark, out_dir)
    with _open_csv_deliveries(data_dir, out) as deliveries:
        if origin is None:
            deliveries = lane_studies.filter_by_origins(
                deliveries, read_table(spark, data_dir, "watched_lanes")
            )
        return _export_drilldown(lane_studies.between(deliveries, origin), out)


def supplier_dataset_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export supplier deliveries with offer keys and lead times as CSV files sorted by receipt time."""
    out = resolve_workspace(spark, out_dir)
    with _open_csv_deliveries(data_dir, out) as deliveries:
        dataset = with_published_names(
            lane_studies.supplier_dataset(
                _filter_supplier_deliveries(deliveries), "line_id"
            )
        )
        return _export_csv(dataset, out / "supplier_dataset")


@contextmanager
def _open_csv_deliveries(data_dir: str, out: Location) -> Iterator[DataFrame]:
    lines = read_table(out.spark, data_dir, "delivery_csv_lines")
    with quarantining(find_malformed_lines(lines), out):
        yield parse_deliveries(lines)


def _filter_supplier_deliveries(deliveries: DataFrame) -> DataFrame:
    return filter_by_channel(deliveries, str(SUPPLIER))


def _export_csv(
    rows: DataFrame, location: Location, folder_per: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as CSV and, like the other exports, return them read back from the files."""
    with new_export(location) as export_dir:
        write_csv(rows, export_dir, folder_per)
    return read_csv(export_dir, rows.schema)


def _export_deciles(deliveries: DataFrame, out: Location) -> DataFrame:
    return _export_csv(
        lane_studies.decile_profiles(deliveries).withColumnsRenamed(_CSV_HEADER),
        out / "lane_deciles",
    )


def _export_extract(deliveries: DataFrame, out: Location) -> DataFrame:
    extract = lane_studies.elapsed_times(deliveries).withColumnsRenamed(_CSV_HEADER)
    return _export_csv(extract, out / "lane_extract", folder_per=LANE_COLUMNS)


def _export_drilldown(deliveries: DataFrame, out: Location) -> DataFrame:
    summaries = with_published_names(
        lane_studies.destination_summaries(_filter_supplier_deliveries(deliveries))
    )
    with new_export(out / "suppliers") as export_dir:
        write_split_documents(
            summaries, export_dir, per="PlacementFromId", order_by="PlacementToId"
        )
    return read_split_documents(export_dir, summaries.schema)


def _unpivot_measures(
    output_name: str, rows: DataFrame, measures: list[str]
) -> DataFrame:
    id_columns = [
        lit(output_name).alias("output"),
        *[col(key).cast("string") for key in _FIGURE_KEYS],
    ]
    return rows.select(*id_columns, *measures).unpivot(
        ["output", *_FIGURE_KEYS], measures, "measure", "value"
    )
