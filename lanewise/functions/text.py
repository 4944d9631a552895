"""Strict parsers for CSV lines and JSON pages.

Spark's ``from_csv`` and ``from_json`` are permissive with malformed input. These parsers detect it so that it can
be quarantined instead of partially parsed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from lanewise.functions import ColumnOrName, as_column
from lanewise.schemas import RECORD_SCHEMA, RECORD_COLUMNS

# Matches one RFC 4180 field. Possessive quantifiers avoid building a backtracking stack on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def is_csv_record(line: ColumnOrName, fields: int) -> Column:
    """Check that a line consists of exactly ``fields`` RFC 4180 fields; false for null."""
    line = as_column(line)
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{fields - 1}}}\z")
    return when(line.contains('"'), is_well_formed).otherwise(
        comma_count.eqNullSafe(fields - 1)
    )


def csv_fields(line: ColumnOrName) -> Column:
    """Split a line that passes :func:`is_csv_record` into an array of unquoted field values."""
    line = as_column(line)
    tokens = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)

    def unquote(token: Column) -> Column:
        unescaped = replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
        return when(token.startswith('"'), unescaped).otherwise(token)

    return when(line.contains('"'), transform(tokens, unquote)).otherwise(
        split(line, ",")
    )


def json_records(body: ColumnOrName) -> Column:
    """Parse a feed page into delivery records; null unless the entire body is a JSON array of objects.

    On its own, ``from_json`` accepts a single object as an array, ignores content after the first value and tolerates
    some errors. To detect this, the body is wrapped between two sentinels derived from its hash. The sentinels parse
    as the first and third elements, with no corrupt record reported, only if the body is exactly one array.
    """
    body = as_column(body)
    sentinel_key = RECORD_COLUMNS[0]
    sentinel = xxhash64(body).cast("string")
    sentinel_page = concat(lit(f'[{{"{sentinel_key}":"'), sentinel, lit('"}]'))
    wrapped = concat(
        lit('{"pages":['),
        sentinel_page,
        lit(","),
        body,
        lit(","),
        sentinel_page,
        lit("]}"),
    )

    def extract_records_if_valid(parsed: Column) -> Column:
        before, records, after = (get(parsed["pages"], index) for index in range(3))
        sentinels_match = (get(before, 0)[sentinel_key] == sentinel) & (
            get(after, 0)[sentinel_key] == sentinel
        )
        return when(
            sentinels_match & parsed["damage"].isNull() & forall(records, isnotnull),
            records,
        )

    # Binding the parsed value to a lambda variable prevents Spark from re-parsing the page for each reference.
    parsed = from_json(
        wrapped,
        f"pages array<array<struct<{RECORD_SCHEMA}>>>, damage string",
        _STRICT_JSON,
    )
    return transform(array(parsed), extract_records_if_valid)[0]
