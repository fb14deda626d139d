"""Transforms for official overnight stay statistics: one row per province, one column per year."""

import re
import unicodedata
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.functions.columns import quoted
from sojourn.functions.literals import nested_literal
from sojourn.functions.parsing import parse_whole_number, remove_whitespace
from sojourn.functions.pricing import guest_nights
from sojourn.operators.joins import skew_aware_left_join
from sojourn.operators.ordering import with_running_total

PROVINCE = "provinces"
# Year columns are plain digits in files. Tables add a "y" prefix to make a valid identifier.
_YEAR_COLUMN = re.compile(r"y?([0-9]{4})")


def year_columns(wide: DataFrame) -> dict[str, str]:
    """Map each four-digit year to its column name, in ascending order."""
    matches = filter(None, map(_YEAR_COLUMN.fullmatch, wide.columns))
    return dict(sorted((match[1], match[0]) for match in matches))


def parse_figure(cell: Column) -> Column:
    """Parse a French-formatted integer such as ``1 234 567``; null if invalid or fractional."""
    return parse_whole_number(remove_whitespace(cell.cast("string")))


def _cells_without_whitespace(names: Iterable[str]) -> Column:
    """Pack columns into an array of whitespace-free strings so one expression can parse them."""
    cells = F.expr(f"array({', '.join(f'string({quoted(name)})' for name in names)})")
    return F.transform(
        cells, lambda cell: remove_whitespace(F.coalesce(cell, F.lit("")))
    )


def normalize(raw: DataFrame) -> DataFrame:
    """Drop rows without a province and parse all other columns as integers."""
    value_cols = [name for name in raw.columns if name != PROVINCE]
    parsed = F.transform(
        _cells_without_whitespace(value_cols), parse_whole_number
    ).alias("figures")
    columns = (
        f"figures[{index}] AS {quoted(name)}" for index, name in enumerate(value_cols)
    )
    return (
        raw.where(F.col(PROVINCE) != "")
        .select(PROVINCE, parsed)
        .selectExpr(PROVINCE, *columns)
    )


def find_unparsed_rows(raw: DataFrame) -> DataFrame:
    """Return rows with empty or unparseable yearly values, listing the years of each kind."""
    years = year_columns(raw)

    def years_where(predicate: Callable[[Column], Column]) -> Column:
        names = nested_literal(list(years), "array<string>")
        return F.array_join(
            F.zip_with("cells", names, lambda c, year: F.when(predicate(c), year)), ","
        )

    return (
        raw.where(F.col(PROVINCE) != "")
        .select(PROVINCE, _cells_without_whitespace(years.values()).alias("cells"))
        .select(
            PROVINCE,
            years_where(lambda c: c == "").alias("empty_years"),
            years_where(lambda c: (c != "") & parse_whole_number(c).isNull()).alias(
                "bad_years"
            ),
        )
        .where("empty_years != '' OR bad_years != ''")
    )


def to_long(wide: DataFrame) -> DataFrame:
    """Unpivot to one ``(destination, year, nuitees)`` row per named province and year.

    Null values are kept. The wide table may be raw or already normalized.
    """
    years = year_columns(wide)
    if not years:
        raise ValueError(f"None of the columns {wide.columns} is named after a year.")
    cells = [F.col(name).cast("string").alias(year) for year, name in years.items()]
    return (
        wide.where(F.col(PROVINCE) != "")
        .select(F.col(PROVINCE).alias("destination"), *cells)
        .unpivot("destination", list(years), "year", "nuitees")
        # Two steps, because parse_figure's generated code fails to compile right after an unpivot.
        .withColumn("nuitees", remove_whitespace(F.col("nuitees")))
        .withColumn("nuitees", parse_whole_number(F.col("nuitees")))
    )


def nights_trend(official: DataFrame) -> DataFrame:
    """Compute each province's yearly nights, year-over-year growth, national share and rank.

    Duplicates resolve to the maximum value. Each year holds a fixed share of all rows, so the rank
    comes from a running count over distinct values instead of a window partitioned by year.
    """
    nights = F.col("nuitees")
    nights_decimal = F.col("nuitees").cast("decimal(20,0)")
    yearly = scratch.checkpoint(
        official.groupBy("destination", "year").agg(F.max(nights).alias("nuitees"))
    )
    value_counts = yearly.dropna(subset=["nuitees"]).groupBy("year", nights).count()
    running_counts = with_running_total(
        value_counts, "reached", F.col("count"), [F.asc("year"), nights.asc()]
    )
    # Safe to broadcast: four-digit years bound the size of this table.
    year_totals = running_counts.groupBy("year").agg(
        F.sum(nights_decimal * F.col("count")).cast("double").alias("national"),
        F.max("reached").alias("year_end"),
    )
    rankings = running_counts.join(F.broadcast(year_totals), "year").select(
        "year",
        nights,
        F.try_divide(nights, "national").alias("national_share"),
        (1 + F.col("year_end") - F.col("reached")).cast("int").alias("year_rank"),
    )
    series_window = Window.partitionBy("destination").orderBy(F.col("year").cast("int"))
    previous = F.first(nights).over(series_window.rangeBetween(-1, -1))
    growth = F.when(previous > 0, (nights_decimal - previous).cast("double") / previous)
    return skew_aware_left_join(
        yearly.withColumn("growth", growth), rankings, ["year", "nuitees"]
    )


def place_key(name: Column) -> Column:
    """Normalize a place name into a join key for reservations and official statistics.

    Truncates at the first hyphen, strips accents, lowercases and trims spaces. Spark has no
    Unicode decomposition, so this uses a pandas UDF; apply it after aggregation.
    """

    def normalize_name(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.partition("-")[0])
        base_chars = (
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return "".join(base_chars).lower().strip(" ")

    @F.pandas_udf("string")
    def normalize_name_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize_name, na_action="ignore")

    return normalize_name_udf(name)


def booked_vs_official(reservations: DataFrame, official: DataFrame) -> DataFrame:
    """Compare booked guest nights per destination and travel year with the official average."""
    join_key = place_key(F.col("destination"))
    booked = (
        reservations.where(F.col("travel_date").isNotNull())
        .groupBy("destination", F.year("travel_date").alias("travel_year"))
        .agg(F.sum(guest_nights()).alias("guest_nights"))
        .withColumn("place", join_key)
    )
    official_by_place = (
        official.groupBy("destination")
        .agg(
            F.sum(F.col("nuitees").cast("decimal(20,0)")).alias("nights"),
            F.count("nuitees").alias("figures"),
        )
        .groupBy(join_key.alias("place"))
        .agg(
            F.count("*").alias("spellings"),
            F.try_divide(F.sum("nights").cast("double"), F.sum("figures")).alias(
                "official_nights"
            ),
        )
    )
    official_mean = F.col("official_nights")
    return booked.join(official_by_place, "place", "left").select(
        "destination",
        "travel_year",
        "guest_nights",
        F.zeroifnull("spellings").cast("int").alias("n_provinces"),
        official_mean,
        F.when(official_mean > 0, F.col("guest_nights") / official_mean).alias(
            "booked_ratio"
        ),
    )
