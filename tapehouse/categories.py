"""Canonical schemas for the four event categories that all sources are normalised into."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SOURCE_COLUMN = "source_system_name"
INSTRUMENT_KEY = (SOURCE_COLUMN, "symbol_code")
RELEASE_KEY = (SOURCE_COLUMN, "publisher_code", "release_code")
BOOK_LEVEL_KEY = (*INSTRUMENT_KEY, "side", "level")

FUTURES = "futures"
OPTIONS = "options"
BOOK_DEPTH = 12

# Constant values that the broker's connectors add to every tick and order book row.
BROKER_CONSTANTS = {
    "symbol_type": FUTURES,
    "price_unit": "1_USdollar",
    "size_unit": "1_contract",
}


@dataclass(frozen=True)
class EventCategory:
    """Metadata for an event category: its topic, tables, schema and key columns.

    Attributes:
        topic: message buffer topic, also used as the full indicator scope name.
        table: table name in the realtime store.
        listing: slowly changing reference table that lists the category's identifiers.
        short_scope: short alias for the indicator scope.
        identifier: identifier column used to cluster rows.
        time: event time column used to partition and order rows.
        date: partition column holding the UTC date of ``time``.
        value: primary measure column.
        ref: column holding an event ID.
        identity: columns hashed to produce the event ID, in hashing order.
        unique_key: unique key declared by the data model, excluding the source column.
        wire_versions: (schema ID, number of leading fields) for each wire schema version, oldest first.
        given_writers: optional writer schema fields by schema ID, overriding ``wire_versions``.
    """

    topic: str
    table: str
    listing: str | None
    short_scope: str | None
    schema: StructType
    identifier: str
    time: str
    date: str
    value: str
    ref: str
    identity: tuple[str, ...]
    unique_key: tuple[str, ...]
    wire_versions: tuple[tuple[int, int], ...]
    given_writers: dict[int, list[StructField]] | None = None

    @property
    def writers(self) -> dict[int, list[StructField]]:
        """Writer schema fields, keyed by schema ID."""
        return self.given_writers or {
            schema_id: self.schema.fields[:count]
            for schema_id, count in self.wire_versions
        }

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def measures(self) -> list[str]:
        """Names of the floating-point columns, whose values must be finite to be valid."""
        return [
            field.name
            for field in self.schema
            if isinstance(field.dataType, DoubleType)
        ]

    @property
    def scopes(self) -> list[str]:
        return [self.topic, self.short_scope]

    @property
    def sort_key(self) -> tuple[str, ...]:
        return (SOURCE_COLUMN, self.identifier, self.time)


def _required_field(name: str, data_type: type[DataType] = StringType) -> StructField:
    return StructField(name, data_type(), nullable=False)


def _optional_field(name: str, data_type: type[DataType] = StringType) -> StructField:
    return StructField(name, data_type(), nullable=True)


_PROVENANCE_FIELDS = [
    _required_field(SOURCE_COLUMN),
    _required_field("component_instance_name"),
    _required_field("ingestion_time", TimestampType),
]
_QUOTE_FIELDS = [
    _required_field("price", DoubleType),
    _required_field("price_unit"),
    _required_field("size", DoubleType),
    _required_field("size_unit"),
]
_OPEN_INTEREST_FIELDS = [
    _optional_field("open_interest", LongType),
    _optional_field("open_interest_unit"),
]
_LISTING_KEY = (SOURCE_COLUMN, "exchange_code", "symbol_code", "symbol_type")
_QUOTE_KEY = ("price", "price_unit", "size", "size_unit")

TICKS = EventCategory(
    topic="derivatives_tick_market_data",
    table="ticks",
    listing="derivative_symbols",
    short_scope="tick",
    schema=StructType(
        [
            *_PROVENANCE_FIELDS,
            _required_field("exchange_code"),
            _required_field("symbol_code"),
            _required_field("symbol_type"),
            *_QUOTE_FIELDS,
            _required_field("tick_time", TimestampType),
            _required_field("event_ref"),
            *_OPEN_INTEREST_FIELDS,
        ]
    ),
    identifier="symbol_code",
    time="tick_time",
    date="tick_date",
    value="price",
    ref="event_ref",
    identity=(*_LISTING_KEY, "tick_time", *_QUOTE_KEY),
    unique_key=("symbol_code", "tick_time"),
    wire_versions=((1, 12), (2, 14)),
)

BOOK_LEVELS = EventCategory(
    topic="derivatives_l2_market_data",
    table="book_levels",
    listing="derivative_symbols",
    short_scope="l2",
    schema=StructType(
        [
            *_PROVENANCE_FIELDS,
            _optional_field("exchange_code"),
            _required_field("symbol_code"),
            _optional_field("symbol_type"),
            *_QUOTE_FIELDS,
            _required_field("side"),
            _required_field("level", IntegerType),
            _required_field("max_level", IntegerType),
            _required_field("l2_time", TimestampType),
            _required_field("event_ref"),
            *_OPEN_INTEREST_FIELDS,
        ]
    ),
    identifier="symbol_code",
    time="l2_time",
    date="l2_date",
    value="price",
    ref="event_ref",
    identity=(*_LISTING_KEY, "l2_time", "side", "level", "max_level", *_QUOTE_KEY),
    unique_key=("symbol_code", "side", "level", "l2_time"),
    wire_versions=((3, 17),),
)

INDICATORS = EventCategory(
    topic="indicators",
    table="indicators",
    listing=None,
    short_scope=None,
    schema=StructType(
        [
            _required_field(SOURCE_COLUMN),
            _required_field("component_instance_name"),
            _required_field("category_schema_ref"),
            _required_field("ingestion_time", TimestampType),
            _required_field("market_event_time", TimestampType),
            _required_field("symbol_code"),
            _required_field("indicator_scope"),
            _required_field("indicator_name"),
            _required_field("indicator_value", DoubleType),
            _required_field("indicator_value_unit"),
        ]
    ),
    identifier="symbol_code",
    time="market_event_time",
    date="event_date",
    value="indicator_value",
    ref="category_schema_ref",
    identity=(),
    unique_key=(
        "symbol_code",
        "market_event_time",
        "indicator_scope",
        "indicator_name",
    ),
    wire_versions=((4, 10),),
)

ECONOMIC_DATA = EventCategory(
    topic="numeric_economic_data",
    table="economic_data",
    listing="economic_releases",
    short_scope="release",
    schema=StructType(
        [
            *_PROVENANCE_FIELDS,
            _required_field("publisher_code"),
            _required_field("release_code"),
            _required_field("release_time", TimestampType),
            _required_field("release_field"),
            _required_field("release_field_value", DoubleType),
            _required_field("release_field_value_unit"),
            _required_field("event_ref"),
        ]
    ),
    identifier="release_code",
    time="release_time",
    date="release_date",
    value="release_field_value",
    ref="event_ref",
    identity=(
        *RELEASE_KEY,
        "release_time",
        "release_field",
        "release_field_value",
        "release_field_value_unit",
    ),
    unique_key=("release_code", "release_time", "release_field"),
    wire_versions=((5, 10),),
)

CATEGORIES = (TICKS, BOOK_LEVELS, INDICATORS, ECONOMIC_DATA)

# Categories that have their own event IDs and serve as inputs to indicators.
BASE_CATEGORIES = (TICKS, BOOK_LEVELS, ECONOMIC_DATA)


def get_category(topic: str) -> EventCategory:
    """Look up a category by topic."""
    for category in CATEGORIES:
        if category.topic == topic:
            return category
    raise ValueError(
        f"{topic!r} is not a category topic; choose from {[c.topic for c in CATEGORIES]}"
    )
