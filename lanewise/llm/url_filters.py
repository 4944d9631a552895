"""Classify web captures against blocklists and allowlists as of fetch time, using only Spark SQL.

A list is a change log of ``entries``: ``list_name``, ``pattern``, ``action`` (``block``, ``allow`` or ``remove``) and
``dated``. A pattern is a domain, which also matches its subdomains, optionally followed by whole path segments, as in
``example.org/forum``. Hosts are case-insensitive; scheme, user, port, query and fragment are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
)

from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import checkpoint

# In ascending precedence, used to break ties between entries with the same list, pattern and date.
ACTIONS = ("remove", "allow", "block")

VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")

# Capture groups: the host, and the path without query and fragment.
_URL_REGEX = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"

# Time buckets are 16 times wider at each successive scale. Open-ended intervals are treated as ending at _MAX_SECONDS.
_SCALE_BITS = 4
_MAX_SECONDS = 1 << 50


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals during which each list blocked or allowed each pattern.

    An entry is valid from ``valid_from`` to ``valid_to`` (exclusive), the date of the next change, or null if there
    is none. Repeating an entry has no effect. Entries without a date, a host or a known action are ignored.
    """
    labels, segments = _parse_url(col("pattern"))
    precedence = array_position(lit(list(ACTIONS)), col("action").cast("string")).cast(
        "int"
    )
    valid_entries = entries.filter(
        col("dated").isNotNull() & (size(labels) > 0) & (precedence > 0)
    )
    grouped = valid_entries.groupBy(
        "list_name", _build_pattern(labels, segments).alias("pattern"), "dated"
    )
    states = grouped.agg(
        element_at(lit(list(ACTIONS)), F.max(precedence)).alias("action")
    )
    window = Window.partitionBy("list_name", "pattern").orderBy("dated")
    changes = states.withColumn(
        "same", lag("action").over(window).eqNullSafe(col("action"))
    ).filter("NOT same")
    validity_columns = col("dated").alias("valid_from"), lead("dated").over(
        window
    ).alias("valid_to")
    return changes.select("list_name", "pattern", "action", *validity_columns).filter(
        col("action") != "remove"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate each row of ``captures``, which must have ``url`` and ``fetched_at``, with its best-matching entry.

    Among the entries active at fetch time, the most specific applies: the longest host, then the longest path.
    Ties go to ``block``, then to the list whose name sorts last. If nothing matches, or the URL or time is null or
    unparseable, ``blocked`` is false and the other :data:`VERDICT_COLUMNS` are null. Duplicate rows are preserved,
    and input columns named like a verdict column are replaced.

    Times are dates or timestamps, and fetch times are cast to the type of ``dated``.
    """
    num_labels, num_segments = (size(part) for part in _parse_url(col("pattern")))
    with_depths = build_validity_intervals(entries).withColumns(
        {"labels": num_labels, "segments": num_segments}
    )
    intervals = checkpoint(
        with_depths, labels=F.max("labels"), segments=F.max("segments")
    )

    join_keys = ["url", "fetched_at"]
    keyed_captures = captures.select(
        col("url").cast("string").alias("url"),
        "fetched_at",
        struct("*").alias("capture"),
    )
    candidate_patterns = _covering_patterns(
        intervals.measures["labels"] or 1, intervals.measures["segments"] or 0
    )
    parsed = keyed_captures.select(*join_keys).withColumns(
        dict(zip(("host", "path"), _parse_url(col("url"))))
    )
    matches = _join_as_of(
        parsed.select(*join_keys, explode(candidate_patterns).alias("pattern")),
        intervals.rows,
    )

    priority = struct(
        "labels",
        "segments",
        (col("action") == "block").alias("blocked"),
        *VERDICT_COLUMNS[1:],
    )
    classified = lookup_join(
        keyed_captures,
        matches.groupBy(*join_keys).agg(F.max(priority).alias("verdict")),
        join_keys,
        "left",
    )
    return classified.select(
        *[
            col("capture")[name].alias(name)
            for name in captures.columns
            if name.lower() not in VERDICT_COLUMNS
        ],
        coalesce("verdict.blocked", lit(False)).alias("blocked"),
        *[f"verdict.{name}" for name in VERDICT_COLUMNS[1:]],
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe row to the intervals of its ``pattern`` that contain its ``fetched_at``.

    Each interval is assigned to the one or two time buckets it overlaps at the finest scale whose buckets are at least
    as long as it is. Intervals of one list do not overlap, so few of them share a bucket. A capture probes one bucket
    per scale used by its pattern, so join fan-out is bounded regardless of the length of the pattern's history.
    """
    time_type = dict(intervals.dtypes)["valid_from"]
    fetched_at = col("fetched_at").try_cast(time_type)

    def to_epoch_seconds(time: Column) -> Column:
        since_epoch = time.cast("timestamp_ntz") - lit("1970-01-01").cast(
            "timestamp_ntz"
        )
        return (time if time_type == "timestamp" else since_epoch).cast("long")

    def to_bucket(epoch_seconds: Column) -> Column:
        return call_function("shiftright", epoch_seconds, col("scale") * _SCALE_BITS)

    start = to_epoch_seconds(col("valid_from"))
    end = coalesce(to_epoch_seconds(col("valid_to")), lit(_MAX_SECONDS))
    scaled_intervals = intervals.withColumn(
        "scale", ceil(log2(end - start + 1) / _SCALE_BITS).cast("int")
    )
    bucketed_intervals = scaled_intervals.withColumn(
        "slot", explode(sequence(to_bucket(start), to_bucket(end)))
    )
    matched_probes = lookup_join(
        probes,
        scaled_intervals.groupBy("pattern").agg(collect_set("scale").alias("scales")),
        ["pattern"],
    )
    bucketed_probes = (
        matched_probes.withColumn("scale", explode("scales"))
        .withColumn("slot", to_bucket(to_epoch_seconds(fetched_at)))
        .drop("scales")
    )
    candidates = lookup_join(
        bucketed_probes, bucketed_intervals, ["pattern", "scale", "slot"]
    )
    return candidates.filter(
        (col("valid_from") <= fetched_at)
        & coalesce(fetched_at < col("valid_to"), lit(True))
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into its host labels and path segments."""
    host, path = (
        regexp_extract(url.cast("string"), _URL_REGEX, group) for group in (1, 2)
    )
    return array_remove(split(lower(host), r"\."), ""), array_remove(
        split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Return all patterns that match ``host`` and ``path``, up to the maximum depth of any listed pattern."""
    host, path = col("host"), col("path")
    label_counts = sequence(
        lit(1), greatest(least(size(host), lit(max_labels)), lit(1))
    )
    segment_counts = sequence(
        lit(0), greatest(least(size(path), lit(max_segments)), lit(0))
    )

    def build_domain_patterns(num_labels: Column) -> Column:
        domain = F.slice(host, -num_labels, num_labels)
        return transform(
            segment_counts,
            lambda depth: _build_pattern(domain, F.slice(path, 1, depth)),
        )

    return flatten(transform(label_counts, build_domain_patterns))
