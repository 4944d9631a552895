"""Incrementally scan every version of every file for credentials, using a ledger to skip completed work.

A version's content is a *blob*, addressed by its SHA-256. The ledger records which rule versions each blob has been
scanned with and where they matched; it never stores the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from lanewise.llm.batches import map_texts
from lanewise.llm.patterns import SPANS_SCHEMA, Pattern
from lanewise.operators.joins import lookup_join
from lanewise.storage.location import Location
from lanewise.storage.scratch import checkpoint
from lanewise.storage.versioned import VersionedTable


@dataclass(frozen=True)
class SecretRule(Pattern):
    """A versioned pattern. Changing the regex creates a new version; after changing ``accepts``, increment
    ``revision``."""

    revision: int = 1

    @property
    def version(self) -> int:
        """The hash that identifies this rule version in the ledger."""
        digest = hashlib.sha256(
            repr((self.kind, self.regex, self.revision)).encode()
        ).digest()
        return int.from_bytes(digest[:8], signed=True)


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]{8,1000}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^/:@\x00-\x20]{1,100}:[^/@\x00-\x20]{3,100}@"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule(
        "service_token",
        r"\b(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
)

_LEDGER_SCHEMA = "blob binary, scanned_with array<bigint>, findings array<struct<rule: bigint, start: int, end: int>>"


@dataclass(frozen=True)
class ScanResult:
    """The findings of a scan, with counts of newly scanned blobs and blob-rule pairs."""

    findings: DataFrame
    scanned_blobs: int
    scanned_pairs: int


def scan_versions(
    versions: DataFrame,
    keys: Sequence[str],
    ledger: Location,
    rules: Sequence[SecretRule] = RULES,
) -> ScanResult:
    """Find secrets in the ``text`` of all ``versions``, scanning only blob-rule pairs not yet in the ledger.

    ``findings`` has one row per row of ``versions``: the ``keys`` (such as path and commit), ``blob_sha256`` and
    ``spans``, ordered by start and then by position in ``rules``. Results of rules no longer passed in stay in the
    ledger but are not reported. A null text is treated as the empty blob. Keys may be null or duplicated; duplicate
    rows are each reported but scanned once. Other columns are ignored. New results are committed atomically, so an
    interrupted scan can safely be rerun.
    """
    rule_versions = [rule.version for rule in rules]
    if not rule_versions or len(set(rule_versions)) < len(rule_versions):
        raise ValueError("A scan needs at least one rule, and each of them once")
    table = VersionedTable(ledger, _LEDGER_SCHEMA)
    text = coalesce(col("text").cast("string"), lit(""))
    texts = versions.select(struct(*keys).alias("path"), text.alias("text"))
    hashed_texts = texts.withColumn("blob", unhex(sha2("text", 256))).withColumn(
        "place", xxhash64("path", "blob")
    )
    paths = checkpoint(hashed_texts.drop("text")).rows

    # Fetch each blob from just one of its paths, so that a blob shared by many paths does not cause skew.
    blobs = paths.groupBy("blob").agg(F.min("place").alias("place"))
    scan_history = (
        table.read()
        .groupBy("blob")
        .agg(flatten(collect_set("scanned_with")).alias("seen"))
    )
    pending_rules = coalesce(
        array_except(lit(rule_versions), "seen"), lit(rule_versions)
    ).alias("due")
    blobs_to_scan = (
        blobs.join(scan_history, "blob", "left")
        .select("blob", "place", pending_rules)
        .filter(size("due") > 0)
    )
    pending = checkpoint(blobs_to_scan, pairs=F.sum(size("due")))
    if pending.count:
        pending_texts = lookup_join(
            _deduplicate_contents(hashed_texts.drop("path"), paths),
            pending,
            ["blob", "place"],
        )
        table.append(
            map_texts(pending_texts, partial(_scan_batch, tuple(rules)), _LEDGER_SCHEMA)
        )
    return ScanResult(
        _join_findings_to_paths(paths, table.read(), rules),
        pending.count,
        pending.measures["pairs"] or 0,
    )


def _deduplicate_contents(contents: DataFrame, paths: DataFrame) -> DataFrame:
    """Deduplicate ``contents``, shuffling only the rows whose ``place`` key occurs more than once."""
    duplicate_keys = checkpoint(
        paths.groupBy("place").count().filter(col("count") > 1).select("place")
    )
    if not duplicate_keys.count:
        return contents
    unique_rows, duplicate_rows = (
        lookup_join(contents, duplicate_keys, ["place"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.distinct())


def _scan_batch(rules: Sequence[SecretRule], batch: pa.RecordBatch) -> tuple:
    findings = [[] for _ in range(batch.num_rows)]
    row_indices = pc.list_parent_indices(batch["due"]).to_numpy()
    pending_versions = batch["due"].flatten().to_numpy()
    for rule in rules:
        version = rule.version
        rows_to_scan = row_indices[pending_versions == version]
        for row, match in rule.find(batch["text"].take(rows_to_scan)):
            findings[rows_to_scan[row]].append((version, *match.span()))
    return batch["blob"], batch["due"], findings


def _join_findings_to_paths(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule")
    ).cast("int")
    active_findings = (
        ledger.select("blob", inline("findings"))
        .withColumn("number", rule_position)
        .filter(col("number") > 0)
    )
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sort_array(collect_set(struct("start", "number", "end"))),
        lambda span: struct(
            element_at(kinds, span["number"]), span["start"], span["end"]
        ),
    )
    path_findings = lookup_join(
        paths,
        active_findings.groupBy("blob").agg(spans.cast(SPANS_SCHEMA).alias("spans")),
        ["blob"],
        "left",
    )
    return path_findings.select(
        "path.*",
        lower(F.hex("blob")).alias("blob_sha256"),
        coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans"),
    )
