"""Utilities for matching text spans with regular expressions, replacing them and summarising them."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

# Spans use zero-based code point offsets with an exclusive end.
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Pattern:
    """Matches one kind of span: the leftmost non-overlapping matches of ``regex``, filtered by ``accepts``.

    The regex must behave identically in RE2, which prefilters the texts, and Python's ``re`` in ASCII mode, which
    provides the offsets. If it starts with a repeated character class, pass that as ``leading_class`` so that a long
    run of those characters is tried once rather than at every position.
    """

    kind: str
    regex: str
    accepts: Callable[[re.Match], bool] = bool
    leading_class: str | None = None

    def find(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield ``(row_index, match)`` for each accepted match in the non-null texts."""
        pattern = re.compile(self.regex, re.ASCII)
        search_pattern = (
            re.compile(f"(?<!{self.leading_class}){self.regex}", re.ASCII)
            if self.leading_class
            else pattern
        )
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, self.regex)
        ).tolist():
            text, position = texts[row_index].as_py(), 0
            while position < len(text) and (
                match := pattern.match(text, position)
                or search_pattern.search(text, position)
            ):
                position = max(match.end(), match.start() + 1)
                if self.accepts(match):
                    yield row_index, match


def apply_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits to the text. Overlapping edits are merged and use the first replacement."""
    parts, position = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= position:
            parts += [text[position:start], replacement]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build report columns that omit the matched text: a count per base kind, a digest of those spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
