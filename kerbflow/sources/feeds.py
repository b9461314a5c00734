"""Mobility responses: `{"last_updated": <epoch seconds>, "data": {"<array>": [<record>, ...]}}`.

A document is valid if its body is one JSON object with an integer `last_updated` and the record
array. Within a valid document, a missing or mistyped field becomes null without affecting other
fields. The scans support both batch and streaming DataFrames.
"""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    expr,
    flatten,
    format_string,
    inline,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from kerbflow.functions import clock
from kerbflow.functions.json_values import (
    ANY_INTEGER,
    KEY_TYPES,
    parse_reply,
    read_reply,
)
from kerbflow.functions.values import let, evaluate_once
from kerbflow.schemas import DOUBLE, BOOLEAN, INT, LONG, TEXT, columns
from kerbflow.settings import LATE_AFTER_SECONDS

# Reject reason for an otherwise valid document dated outside years 1 to 9999, e.g. epoch millis.
UNSTORABLE_TIME = "unstorable_time"
REJECT_REASONS = (
    "empty",
    "not_json",
    "no_time",
    "no_records",
    "no_measure",
    UNSTORABLE_TIME,
)


@dataclass(frozen=True)
class Feed:
    """A feed definition: the JSON key of its record array and the record schema.

    `keys` maps field names to JSON keys where a publisher uses different names.
    """

    array: str
    record: StructType
    keys: Mapping[str, str] = field(default_factory=dict)

    def with_keys(self, keys: Mapping[str, str]) -> "Feed":
        """Return a copy of this feed with different JSON keys for its fields or record array."""
        return Feed(keys.get(self.array, self.array), self.record, keys)


VEHICLES = Feed(
    "bikes",
    columns(
        bike_id=TEXT,
        provider_id=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        is_disabled=BOOLEAN,
        is_reserved=BOOLEAN,
    ),
)
STATION_STATUS = Feed(
    "stations",
    columns(
        station_id=TEXT,
        provider_id=TEXT,
        is_installed=BOOLEAN,
        is_renting=BOOLEAN,
        is_returning=BOOLEAN,
        num_bikes_available=INT,
    ),
)
STATION_INFORMATION = Feed(
    "stations",
    columns(station_id=TEXT, name=TEXT, provider_id=TEXT, lat=DOUBLE, lon=DOUBLE),
)
PROVIDERS = Feed(
    "providers", columns(provider_id=TEXT, name=TEXT, vehicle_type=TEXT, operator=TEXT)
)


def is_storable_timestamp(seconds: Column) -> Column:
    """Return whether epoch seconds fall within the years 1 to 9999 in every time zone."""
    return seconds.between(clock.EARLIEST_EPOCH, clock.LATEST_EPOCH)


def defect(
    response: Column, time: str, checks: dict[str, Column], strict: bool = False
) -> Column:
    """Return the first reject reason that applies to the parsed `response`, or null if valid.

    `time` names the epoch seconds field, and `checks` maps additional reasons to their conditions.
    If `strict`, an invalid document fails the job instead.
    """
    checks = {"no_time": response[time].isNull(), **checks}
    reason = when(
        response.isNull(), expr(r"if(body RLIKE r'[^ \t\r\n]', 'not_json', 'empty')")
    )
    for name, condition in checks.items():
        reason = reason.when(condition, name)
    if strict:
        failure = raise_error(
            format_string("Document %s is invalid: %s", "doc_id", reason)
        )
        reason = when(reason.isNotNull(), failure.cast("string"))
    return reason.alias("defect")


def filter_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return the parsed documents that passed validation."""
    return parsed.filter("defect IS NULL")


class SkippedDocumentCounter:
    """Counts skipped `documents` using observed metrics, avoiding a separate pass over the data."""

    def __init__(self, parsed: DataFrame):
        self._observation = Observation()
        counts = (
            expr(f"count_if(defect = '{name}') AS `{name}`") for name in REJECT_REASONS
        )
        self.documents = parsed.observe(self._observation, *counts)

    def counts(self) -> dict[str, int] | None:
        """Return counts by reject reason once the job has run, or None if it skipped the scan."""
        if not self._observation._jo.getRow().length():
            return None
        return {name: count for name, count in self._observation.get.items() if count}


@cache
def _build_parse_expression(
    array: str,
    element: DataType,
    quick_element: DataType | None = None,
    strict: bool = False,
    any_time: bool = False,
) -> Column:
    """Build the expression for `polled` (epoch seconds), `records` and `defect`, cached per feed.

    The fast path parses records in one pass as `quick_element`. If that yields no usable timestamp
    or no array, the document falls back to the slow path. Only the slow path can reject a
    document, so all scans agree on which documents are valid.
    """

    def parse_body(parser, time_type: DataType, record_type: DataType) -> Column:
        return parser(
            "body",
            columns(
                last_updated=time_type, data=columns(**{array: ArrayType(record_type)})
            ),
        )

    def validate(response: Column, fail_fast: bool) -> Column:
        checks = {"no_records": response["data"][array].isNull()}
        if not any_time:
            checks[UNSTORABLE_TIME] = ~is_storable_timestamp(response["last_updated"])
        return defect(response, "last_updated", checks, fail_fast)

    def unpack(response: Column) -> Column:
        records = response["data"][array]
        if quick_element is not None:
            records = records.cast(ArrayType(quick_element))
        polled = response["last_updated"].alias("polled")
        return struct(polled, records.alias("records"), validate(response, strict))

    def unpack_if_valid(response: Column) -> Column:
        return when(validate(response, fail_fast=False).isNull(), unpack(response))

    slow_path = let(parse_body(read_reply, ANY_INTEGER, element), unpack)
    if quick_element is None:
        return evaluate_once(slow_path)
    return evaluate_once(
        coalesce(
            let(parse_body(parse_reply, LONG, quick_element), unpack_if_valid),
            slow_path,
        )
    )


def parse_envelopes(documents: DataFrame, feed: Feed) -> DataFrame:
    """Add `polled`, `defect` and `record_count` to each document without parsing record fields."""
    parsed = documents.select(
        "*", _build_parse_expression(feed.array, columns(), columns())
    )
    return parsed.withColumn("record_count", array_size("records")).drop("records")


def scan_field_types(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return `polled`, `field` and `json_type` for each key of each record in valid documents."""
    valid = filter_valid_documents(
        documents.select("*", _build_parse_expression(feed.array, KEY_TYPES))
    )
    fields = flatten(array_compact("records"))
    return valid.select(*documents.columns, "polled", inline(fields))


def is_late() -> Column:
    """Return whether a parsed document arrived more than `LATE_AFTER_SECONDS` after its poll."""
    deadline = clock.epoch_to_timestamp(expr(f"polled + {LATE_AFTER_SECONDS}"))
    return col("fetched_at") > deadline


def parse_records(
    documents: DataFrame, feed: Feed, strict: bool = False, any_time: bool = False
) -> DataFrame:
    """Replace each document's body with the parsed `polled` (epoch seconds), `records` and `defect`.

    With `any_time`, out-of-range timestamps are not rejected.
    """
    field_types, fast_types = {}, {}
    for column in feed.record:
        key = feed.keys.get(column.name, column.name)
        field_types[key] = column.dataType
        # Parse string fields as variants: only an actual JSON string then casts to binary.
        fast_types[key] = VariantType() if column.dataType == TEXT else column.dataType
    parse_expr = _build_parse_expression(
        feed.array, columns(**field_types), columns(**fast_types), strict, any_time
    )
    return documents.select("*", parse_expr).drop("body")


def records_of(
    parsed: DataFrame,
    feed: Feed,
    offset: clock.TimeZoneSpec = 0,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode valid parsed documents into one typed row per record, keeping duplicates.

    Rows keep the document columns and add `record_idx`, the feed's fields and the document's
    `last_updated` in the time zone `offset` (null if the timestamp is out of range). With
    `keep_empty`, a document without records produces one row with null record fields.
    """
    fields = []
    for column in feed.record:
        value = f"record.`{feed.keys.get(column.name, column.name)}`"
        typed = (
            f"string(try_cast({value} AS binary))" if column.dataType == TEXT else value
        )
        fields.append(f"{typed} AS {column.name}")
    doc_cols = [
        name for name in parsed.columns if name not in ("polled", "records", "defect")
    ]
    seconds = when(is_storable_timestamp(col("polled")), col("polled"))
    explode = "posexplode_outer" if keep_empty else "posexplode"
    return (
        filter_valid_documents(parsed)
        .withColumn(
            "last_updated",
            clock.to_local_time(clock.epoch_to_timestamp(seconds), offset),
        )
        .selectExpr(
            *doc_cols, "last_updated", f"{explode}(records) AS (record_idx, record)"
        )
        .selectExpr(*doc_cols, "record_idx", *fields, "last_updated")
    )


def scan_records(
    documents: DataFrame,
    feed: Feed,
    offset: clock.TimeZoneSpec = 0,
    strict: bool = False,
    any_time: bool = False,
) -> DataFrame:
    """Parse documents with `parse_records` and explode them with `records_of`."""
    return records_of(parse_records(documents, feed, strict, any_time), feed, offset)


class Poll(NamedTuple):
    """A poll's time in epoch seconds, and the fetch times of its first and last valid pages."""

    polled: int
    first_fetched: dt.datetime
    last_fetched: dt.datetime


def newest_poll(documents: DataFrame, feed: Feed) -> Poll | None:
    """Return the latest poll with a valid page, or None, without parsing record fields."""
    envelopes = filter_valid_documents(parse_envelopes(documents, feed))
    first, last = envelopes.selectExpr(
        "min(struct(-polled, fetched_at))", "max(struct(polled, fetched_at))"
    ).first()
    return last and Poll(last.polled, first.fetched_at, last.fetched_at)


def poll_records(documents: DataFrame, feed: Feed, poll: Poll | None) -> DataFrame:
    """Return the records of `poll` (empty if None), parsing only documents in its fetch window."""
    if poll is None:
        return scan_records(documents.filter("false"), feed).select(feed.record.names)
    start, end = map(clock.timestamp_literal, (poll.first_fetched, poll.last_fetched))
    candidate_docs = documents.filter(col("fetched_at").between(start, end))
    pages = parse_records(candidate_docs, feed).filter(col("polled") == poll.polled)
    return records_of(pages, feed).select(feed.record.names)


def get_latest_poll_records(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the records from all valid pages of the latest poll.

    Every poll of a lookup feed is a full snapshot, so joining to all polls would duplicate rows.
    """
    return poll_records(documents, feed, newest_poll(documents, feed))


def scan_sightings(documents: DataFrame, offset: clock.TimeZoneSpec) -> DataFrame:
    """Parse vehicle documents into records with the lake's column names."""
    return scan_records(documents, VEHICLES, offset).withColumnRenamed(
        "bike_id", "vehicle_id"
    )
