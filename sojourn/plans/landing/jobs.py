"""A job that curates the landed CSV files and reconciles record counts per file."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.functions.parsing import parse_as, parse_whole_number
from sojourn.operators import cleaning
from sojourn.operators.joins import lookup
from sojourn.operators.landed_files import YEAR_PATTERN, get_field_by_header
from sojourn.operators.official_stats import PROVINCE, parse_figure
from sojourn.plans.runs import Published, Run
from sojourn.sources import feeds, landed

_HEADERS = {"review": "Review", "rating": "Rating"}
_COUNT_COLUMNS = ("n_records", "n_invalid", "n_kept", "control_total")


def curate_landed_files(run: Run) -> Published:
    """Rebuild the four feeds' curated tables and ``landed_file_account`` (one row per file).

    Each curated row retains its source ``file_id``. A file with an unclosed quote is flagged as
    ``broken`` and excluded entirely. ``control_total`` sums the retained records' nights, ratings,
    rainy days or parseable years, for reconciliation against the sender's total.
    """
    source_files = landed.landed_files(run.spark, run.landing)
    nights = F.col("duration_nights")
    rating = F.col("rating")
    rain_flag = F.when(F.col("precipitation") > 0, 1)
    file_metrics = _curate_statistics(
        run, source_files.records(";,", only=feeds.TOURISM_STATS.name)
    )
    for feed, rules, clean, control_value in (
        (
            feeds.RESERVATIONS,
            cleaning.RESERVATION_RULES,
            cleaning.clean_reservations,
            nights,
        ),
        (feeds.REVIEWS, cleaning.REVIEW_RULES, cleaning.clean_reviews, rating),
        (feeds.WEATHER, cleaning.WEATHER_RULES, cleaning.clean_weather, rain_flag),
    ):
        columns = [
            _cast_column(name, data_type) for name, data_type in feed.columns.items()
        ]
        raw, malformed_files = _split_valid_and_malformed(
            source_files.records(";,", only=feed.name), columns
        )
        curated = run.publish(feed.name, clean(raw)).rows
        file_metrics += [
            malformed_files,
            _aggregate_by_file(
                rules.parse(raw),
                n_records=F.count("*"),
                n_invalid=F.count(rules.rejection()),
            ),
            _aggregate_by_file(
                curated, n_kept=F.count("*"), control_total=F.sum(control_value)
            ),
        ]
    totals = _aggregate_by_file(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), file_metrics),
        broken=F.bool_or("broken"),
        **{name: F.sum(name) for name in _COUNT_COLUMNS},
    )
    csv_files = source_files.names().filter(
        F.col("feed").isin([feed.name for feed in landed.CSV_FEEDS])
    )
    return run.publish(
        "landed_file_account",
        csv_files.join(totals, "file_id", "left")
        .fillna({"broken": False} | dict.fromkeys(_COUNT_COLUMNS, 0))
        .withColumn("n_duplicate", F.expr("n_records - n_invalid - n_kept")),
    )


def _curate_statistics(run: Run, records: DataFrame) -> list[DataFrame]:
    def build_year_struct(year: Column) -> Column:
        return F.struct(
            year.alias("year"), parse_figure(get_field_by_header(year)).alias("nuitees")
        )

    years = F.array_distinct(F.filter("header", lambda name: name.rlike(YEAR_PATTERN)))
    columns = [
        _cast_column(PROVINCE, "string"),
        F.transform(years, build_year_struct).alias("figures"),
    ]
    raw, malformed_files = _split_valid_and_malformed(records, columns)
    valid_records = raw.dropna(subset=[PROVINCE]).withColumnRenamed(
        PROVINCE, "destination"
    )
    unpivoted = valid_records.select("destination", F.inline("figures"), "file_id")
    curated = run.publish("tourism_stats_officielles", unpivoted).rows
    n_valid = F.count(PROVINCE)
    return [
        malformed_files,
        _aggregate_by_file(
            raw,
            n_records=F.count("*"),
            n_invalid=F.count("*") - n_valid,
            n_kept=n_valid,
        ),
        _aggregate_by_file(curated, control_total=F.count("nuitees")),
    ]


def _cast_column(name: str, data_type: str) -> Column:
    if name == "landed_at":
        return F.col(name)
    text = get_field_by_header(_HEADERS.get(name, name))
    value = (
        parse_whole_number(text).try_cast(data_type)
        if data_type == "int"
        else parse_as(text, data_type)
    )
    return value.alias(name)


def _split_valid_and_malformed(
    records: DataFrame, columns: list[Column]
) -> tuple[DataFrame, DataFrame]:
    """Return ``columns`` from well-formed files and the IDs of malformed files, in one scan."""
    typed_records = scratch.checkpoint(
        records.select(*columns, "file_id", "is_header", "stray_quote")
    )
    malformed_files = (
        typed_records.filter("stray_quote")
        .select("file_id", F.lit(True).alias("broken"))
        .distinct()
    )
    valid_records = lookup(
        typed_records.filter("NOT is_header"), malformed_files, "file_id", "left_anti"
    )
    return valid_records.select(*typed_records.columns[:-2]), malformed_files


def _aggregate_by_file(rows: DataFrame, **aggregates: Column) -> DataFrame:
    return rows.groupBy("file_id").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
