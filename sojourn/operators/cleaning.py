"""Cleaning of the reservation, review and weather feeds.

Each feed is parsed, validated, then deduplicated by key. Validation runs before deduplication so
an invalid row never displaces a valid one. The row kept for each key is chosen by its values, so
results do not depend on row order or partitioning. Extra columns pass through.
"""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.columns import quoted
from sojourn.functions.parsing import empty_as_null, parse_date
from sojourn.operators.dedup import ascending, keep_first, split_duplicate_candidates

# Payload columns of a reservation record, in schema order.
BOOKING_COLUMNS = (
    "client_id",
    "destination",
    "booking_date",
    "travel_date",
    "duration_nights",
    "n_travelers",
    "price_per_night",
    "total_price",
    "nationality",
    "client_age",
)
READINGS = ("temp_max", "temp_min", "precipitation")


@dataclass(frozen=True)
class CleaningRules:
    """Parsing, validation and deduplication rules for a feed, shared with audits and streams.

    ``checks`` maps each rejection reason to a SQL condition that valid rows must satisfy.
    ``precedence`` lists the ascending sort columns that determine which row is kept per key.
    """

    parse: Callable[[DataFrame], DataFrame]
    checks: dict[str, str]
    key: tuple[str, ...]
    precedence: tuple[str, ...]

    def rejection(self) -> Column:
        """Return the reason for a parsed row's first failed check, or null if the row is valid."""
        cases = (
            f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
            for reason, condition in self.checks.items()
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    def valid_rows(self, raw: DataFrame) -> DataFrame:
        """Parse ``raw`` and return the rows that pass every check, including duplicates."""
        return self.parse(raw).filter(
            " AND ".join(f"({condition})" for condition in self.checks.values())
        )

    def order(self, df: DataFrame) -> list[str]:
        """Return the precedence columns in ``df``, then sortable extra columns as tie-breakers."""
        known_columns = {*self.key, *self.precedence}
        extra_columns = [
            name
            for name, data_type in df.dtypes
            if name not in known_columns
            and "map<" not in data_type
            and "variant" not in data_type
        ]
        return [name for name in self.precedence if name in df.columns] + extra_columns

    def survivors(
        self, raw: DataFrame, required_columns: Sequence[str] = (), rescan: bool = False
    ) -> DataFrame:
        """Return one valid row per key, with at least ``required_columns`` (all by default).

        Rows that tie on the sort columns up to the last required one are interchangeable for the
        caller, so later columns are pruned from the scan and shuffle.

        Set ``rescan`` if ``raw`` is cheap to read multiple times, such as Parquet. Keys are then
        counted first, and only duplicate candidates are sorted and shuffled.
        """
        valid_df = self.valid_rows(raw)
        sort_columns = self.order(valid_df)
        if required_columns:
            last_index = max(
                (
                    sort_columns.index(name)
                    for name in required_columns
                    if name in sort_columns
                ),
                default=0,
            )
            sort_columns = sort_columns[: last_index + 1]
            valid_df = valid_df.selectExpr(
                *map(
                    quoted, dict.fromkeys([*self.key, *sort_columns, *required_columns])
                )
            )
        if not rescan:
            return keep_first(valid_df, self.key, ascending(sort_columns))
        candidates_df, unique_df = split_duplicate_candidates(valid_df, self.key)
        return unique_df.union(
            keep_first(candidates_df, self.key, ascending(sort_columns))
        )


def _as_date(name: str) -> Column:
    return parse_date(F.col(name).cast("string"))


def _parse_reservations(raw: DataFrame) -> DataFrame:
    string_columns = ("reservation_id", "client_id", "destination", "nationality")
    return raw.withColumns(
        {name: empty_as_null(F.col(name)) for name in string_columns}
        | {name: _as_date(name) for name in ("booking_date", "travel_date")}
    )


def _parse_reviews(raw: DataFrame) -> DataFrame:
    renamed = raw.withColumnsRenamed({"review": "review_text", "Rating": "rating"})
    return renamed.withColumn("review_text", F.trim("review_text"))


def _parse_weather(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", _as_date("date"))


RESERVATION_RULES = CleaningRules(
    parse=_parse_reservations,
    checks={
        "no_destination": "destination != ''",
        "bad_total_price": "total_price > 0",
        "bad_nights": "duration_nights > 0",
        "bad_travelers": "n_travelers > 0",
    },
    key=("reservation_id",),
    precedence=("landed_at", *BOOKING_COLUMNS),
)
REVIEW_RULES = CleaningRules(
    parse=_parse_reviews,
    checks={
        "short_text": "length(review_text) >= 11",
        "bad_rating": "rating >= 1 AND rating <= 5",
    },
    key=("review_text",),
    precedence=("landed_at", "rating"),
)
WEATHER_RULES = CleaningRules(
    parse=_parse_weather,
    checks={
        "no_destination": "destination != ''",
        "no_temp_max": "temp_max IS NOT NULL",
    },
    key=("date", "destination"),
    precedence=READINGS,
)


def lead_time_days() -> Column:
    """Return days from booking to travel: negative if booked later, null if either date is null."""
    return F.datediff("travel_date", "booking_date")


def _timestamp_or_now(at: datetime.datetime | None) -> Column:
    return F.current_timestamp() if at is None else F.lit(at)


def clean_reservations(
    raw: DataFrame, at: datetime.datetime | None = None, rescan: bool = False
) -> DataFrame:
    """Return the earliest valid record per reservation, adding lead time and ingestion time.

    A valid row has a destination and a positive total price, duration and traveler count. Rows
    with null dates or client IDs are kept, and all rows with a null reservation ID are deduplicated
    as one key. For ``rescan``, see ``CleaningRules.survivors``.
    """
    return RESERVATION_RULES.survivors(raw, rescan=rescan).withColumns(
        {"lead_time_days": lead_time_days(), "ingested_at": _timestamp_or_now(at)}
    )


def clean_reservation_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of ``clean_reservations``, from a narrower scan and shuffle."""
    required_columns = [name for name in columns if name != "lead_time_days"]
    if "lead_time_days" not in columns:
        return RESERVATION_RULES.survivors(raw, required_columns).select(*columns)
    deduplicated = RESERVATION_RULES.survivors(
        raw, [*required_columns, "booking_date", "travel_date"]
    )
    return deduplicated.withColumn("lead_time_days", lead_time_days()).select(*columns)


def clean_reviews(raw: DataFrame, at: datetime.datetime | None = None) -> DataFrame:
    """Return the earliest valid record per review text, adding text length and ingestion time.

    Leading and trailing spaces are trimmed; other whitespace and case are significant. A valid
    review has at least 11 characters and a rating from 1 to 5. Ties on ``landed_at`` keep the
    lower rating.
    """
    return REVIEW_RULES.survivors(raw).withColumns(
        {"review_length": F.length("review_text"), "ingested_at": _timestamp_or_now(at)}
    )


def clean_weather(raw: DataFrame) -> DataFrame:
    """Return the lowest reading per destination and date, ignoring rows with a null ``temp_max``.

    Unparseable dates become null and are deduplicated as one date per destination.
    """
    return WEATHER_RULES.survivors(raw)
