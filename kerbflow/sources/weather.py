"""Parse weather responses: a JSON object per poll with `dt`, `coord`, `main` and `weather[]`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exists, from_json, get, struct, when
from pyspark.sql.types import ArrayType

from kerbflow.functions import clock
from kerbflow.functions.json_values import ANY_INTEGER, quote_numbers, read_reply
from kerbflow.functions.values import let, evaluate_once
from kerbflow.schemas import DOUBLE, LONG, TEXT, columns
from kerbflow.sources.feeds import (
    UNSTORABLE_TIME,
    defect,
    is_storable_timestamp,
    filter_valid_documents,
)

CONDITION_SCHEMA = columns(id=LONG, main=TEXT, description=TEXT)
RESPONSE_SCHEMA = columns(
    dt=ANY_INTEGER,
    coord=columns(lat=DOUBLE, lon=DOUBLE),
    main=columns(temp=DOUBLE, feels_like=DOUBLE, pressure=DOUBLE, humidity=DOUBLE),
    weather=ArrayType(CONDITION_SCHEMA),
)
_MEASURES_SCHEMA = columns(
    coord=columns(lat=TEXT, lon=TEXT), main=columns(temp=TEXT, feels_like=TEXT)
)


def parse_weather(documents: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and validate documents as observations, adding `reply`, `conditions` and `defect`."""

    def validate_response(response: Column) -> Column:
        conditions = response["weather"]
        required_fields = [
            (group.name, name)
            for group in _MEASURES_SCHEMA
            for name in group.dataType.names
        ]
        measures = array(*(response[group][name] for group, name in required_fields))
        checks = {
            "no_records": get(conditions, 0)["id"].isNull(),
            "no_measure": exists(measures, lambda measure: measure.isNull()),
            UNSTORABLE_TIME: ~is_storable_timestamp(response["dt"]),
        }
        defect_col = defect(response, "dt", checks, strict)
        return struct(
            response.alias("reply"), conditions.alias("conditions"), defect_col
        )

    return documents.select(
        "*", evaluate_once(let(read_reply("body", RESPONSE_SCHEMA), validate_response))
    )


def _parse_measures_as_strings() -> Column:
    """Parse the measures as strings, quoting them first so that 1.50 is not normalized to 1.5."""
    return from_json(quote_numbers("body"), _MEASURES_SCHEMA)


def observations_of(parsed: DataFrame, offset: clock.TimeZoneSpec) -> DataFrame:
    """Return one lake row (no ID yet) per parsed response with a time, condition and measures."""
    valid_df = filter_valid_documents(parsed)
    local_time = clock.to_local_time(clock.epoch_to_timestamp("reply.dt"), offset)
    return valid_df.withColumns(
        {"spelt": _parse_measures_as_strings(), "time_request": local_time}
    ).selectExpr(
        "doc_id",
        "spelt.main.temp AS temperature",
        "string(get(conditions, 0).id) AS weather_id",
        "spelt.coord.lat",
        "spelt.coord.lon",
        "spelt.main.feels_like AS temp_fees_like",
        "time_request",
    )


def scan_condition_descriptions(documents: DataFrame) -> DataFrame:
    """Return each fully populated condition with its array index. No other fields are required."""
    return (
        parse_weather(documents)
        .selectExpr("doc_id", "posexplode(conditions) AS (condition_idx, stated)")
        .selectExpr(
            "doc_id",
            "condition_idx",
            "string(stated.id) AS weather_id",
            "stated.description",
            "stated.main",
        )
        .dropna()
    )


def scan_conditions(documents: DataFrame) -> DataFrame:
    """Explode each timestamped response into one row per condition, with the response's measures.

    `observed_at` is in UTC, and is null if it falls outside the years 1 to 9999.
    """
    epoch_seconds = col("reply.dt")
    timestamped_df = parse_weather(documents).filter(epoch_seconds.isNotNull())
    exploded_df = timestamped_df.selectExpr(
        "doc_id", "reply", "posexplode(conditions) AS (condition_idx, stated)"
    )
    return exploded_df.select(
        "doc_id",
        "condition_idx",
        clock.epoch_to_timestamp(
            when(is_storable_timestamp(epoch_seconds), epoch_seconds)
        ).alias("observed_at"),
        col("stated.id").try_cast("int").alias("condition_code"),
        "stated.main",
        "stated.description",
        "reply.main.*",
    )
