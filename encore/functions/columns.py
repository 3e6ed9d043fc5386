"""Scalar column functions (no UDFs): ids, instants, durations, lists, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas

__all__ = [
    "TRACK_URI_PREFIX", "uri_to_id", "is_track_uri", "parse_ts", "parse_ts_lenient",
    "epoch_ms", "listened_seconds", "track_seconds", "join_list", "first_of",
    "hour_of_day", "round_hours", "exact_seconds", "typed_null", "parse_body", "is_valid_json", "month_key",
]

# Prefix of a track URI in the export; anything else (episodes, local files) is not a track.
TRACK_URI_PREFIX = "music:track:"


def uri_to_id(uri: Column | str) -> Column:
    """Text after the last colon of a URI."""
    return F.substring_index(F.col(uri) if isinstance(uri, str) else uri, ":", -1)


def is_track_uri(uri: Column | str) -> Column:
    """True for URIs that start with the track prefix (case-sensitive); NULL and '' are not tracks."""
    c = F.col(uri) if isinstance(uri, str) else uri
    return F.coalesce(c.startswith(TRACK_URI_PREFIX), F.lit(False))


def parse_ts(text: Column | str) -> Column:
    """ISO-8601 text to a UTC instant; under ANSI mode malformed text fails the job."""
    return F.to_timestamp(F.col(text) if isinstance(text, str) else text)


def parse_ts_lenient(text: Column | str) -> Column:
    """As parse_ts, but malformed text (such as '0000-00-00') gives NULL."""
    return F.try_to_timestamp(F.col(text) if isinstance(text, str) else text)


def epoch_ms(ts: Column | str) -> Column:
    """An instant as whole milliseconds since 1970-01-01 UTC, truncated."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def listened_seconds(ms: Column | str) -> Column:
    """Time listened in seconds, unrounded; a missing ms_played counts as 0."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.coalesce(c, F.lit(0)).cast("double") / F.lit(1000.0)


def track_seconds(ms: Column | str) -> Column:
    """Track length in seconds to one decimal, rounded like Python's round() on the double.

    format_number rounds the exact binary value, so 200050 ms gives 200.1 and
    200350 ms gives 200.3 exactly as Python does. A missing length gives 0.0.
    """
    c = F.col(ms) if isinstance(ms, str) else ms
    seconds = F.coalesce(c, F.lit(0)).cast("double") / F.lit(1000.0)
    return F.regexp_replace(F.format_number(seconds, 1), ",", "").cast("double")


def join_list(arr: Column, field: str | None = None) -> Column:
    """Comma-join an array (or one field of an array of structs) in order; empty or absent gives ''."""
    values = arr if field is None else F.transform(arr, lambda x: x[field])
    return F.coalesce(F.array_join(values, ","), F.lit(""))


def first_of(arr: Column, field: str) -> Column:
    """A field of the first element; NULL when the array is empty or absent."""
    return F.get(arr, 0)[field]


def hour_of_day(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour 0-23 of an instant in the given time zone (the session runs in UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c if tz == "UTC" else F.from_utc_timestamp(c, tz))


def exact_seconds(seconds: Column | str) -> Column:
    """A double duration as an exact decimal (its shortest decimal text), summed without drift."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return c.cast(T.DecimalType(38, 9))


def round_hours(total_seconds: Column) -> Column:
    """Decimal seconds to hours, rounded half away from zero to two places, as decimal(38,2)."""
    return F.round(total_seconds / F.lit(3600), 2).cast(T.DecimalType(38, 2))


def typed_null(data_type: T.DataType | str) -> Column:
    """A NULL of a fixed type, for columns a writer leaves unset."""
    return F.lit(None).cast(data_type)


def parse_body(body: Column | str, kind: str) -> Column:
    """Parse a landed body with the declared schema of its kind; bad JSON lands in _corrupt_record."""
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(
        c, schemas.BODY_SCHEMAS[kind],
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT},
    )


def is_valid_json(parsed: Column) -> Column:
    """True when a parsed body was well-formed JSON (NULL bodies are not)."""
    return parsed.isNotNull() & parsed[schemas.CORRUPT].isNull()


def month_key(ts: Column | str) -> Column:
    """UTC month of an instant as 'yyyy-MM' (the partition value of event tables)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")
