"""Incremental aggregates that read only the rows appended to their source table."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.functions.dates import month_start, utc_date
from sojourn.operators.cleaning import RESERVATION_RULES
from sojourn.operators.clients import MEAN_FEATURES
from sojourn.plans.loads import get_last_processed_write
from sojourn.plans.runs import Run
from sojourn.sources.tables import KeyedTable


@dataclass(frozen=True)
class Summary:
    """A materialized aggregate of the curated table or feed named by ``source``.

    It stores ``sums`` and ``maxima`` per ``key``, both of which can be updated incrementally. Means
    are ``derived`` from the sums, so they average over rows rather than batches.
    """

    name: str
    source: str
    key: dict[str, Column]
    sums: dict[str, Column]
    maxima: dict[str, Column] = field(default_factory=dict)
    derived: dict[str, Column] = field(default_factory=dict)
    condition: Column | str = "true"

    def table(self, run: Run) -> KeyedTable:
        """Return the table that stores the aggregate."""
        return KeyedTable(run.spark, run.curated, self.name, list(self.key))

    def catch_up(self, run: Run) -> None:
        """Aggregate the source's new writes, upserting only the affected keys.

        The last processed write number is committed as the label of the update itself, so each
        write is counted exactly once even after a failure. A rebuilt source forces a full refresh.
        """
        source = run.table(self.source)
        pending, full_refresh = source.writes_since(
            get_last_processed_write(self.table(run))
        )
        if pending:
            self.take_in(
                run, source.read_writes(pending), str(pending[-1].number), full_refresh
            )

    def take_in(
        self, run: Run, df: DataFrame, label: str, full_refresh: bool = False
    ) -> None:
        """Merge in ``df`` as one labelled write; with ``full_refresh``, rebuild from it alone."""
        table = self.table(run)
        exprs = self.key | self.sums | self.maxima
        columns = (expr.alias(name) for name, expr in exprs.items())
        delta_df = self._totals(df.filter(self.condition).select(*columns))
        if full_refresh or not table.writes():
            table.publish(delta_df, label)
        else:
            with scratch.temporary_table(delta_df) as staged_df:
                table.add(
                    self._totals(table.read_matching(staged_df).unionByName(staged_df)),
                    label,
                )

    def _totals(self, df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in self.sums),
            *(F.max(name).alias(name) for name in self.maxima),
        )
        return totals_df.withColumns(self.derived)


def monthly_demand() -> Summary:
    """Define the reservation count and revenue per destination and travel month."""
    return Summary(
        "monthly_demand",
        source="reservations",
        key={"destination": F.col("destination"), "ds": month_start("travel_date")},
        sums={"y": F.lit(1), "revenue": F.col("total_price")},
        condition=F.col("travel_date").isNotNull(),
    )


def client_profiles() -> Summary:
    """Define the segmentation features and latest reservation landing time per client."""
    sums = {"nb_reservations": F.col("reservation_id").isNotNull().cast("int")}
    for column in MEAN_FEATURES.values():
        sums[f"sum_{column}"] = F.col(column)
        sums[f"count_{column}"] = F.col(column).isNotNull().cast("int")
    return Summary(
        "client_profiles",
        source="reservations",
        key={"client_id": F.col("client_id")},
        sums=sums,
        maxima={"last_landed_at": F.col("landed_at")},
        derived={
            name: F.try_divide(f"sum_{c}", f"count_{c}")
            for name, c in MEAN_FEATURES.items()
        },
    )


def monthly_sentiment() -> Summary:
    """Define the review count and mean polarity per sentiment and UTC month of first landing."""
    return Summary(
        "monthly_sentiment",
        source="reviews_sentiment",
        key={
            "landed_month": month_start(utc_date("landed_at")),
            "sentiment": F.col("sentiment"),
        },
        sums={"n_reviews": F.lit(1), "sum_polarity": F.col("polarity")},
        derived={"avg_polarity": F.col("sum_polarity") / F.col("n_reviews")},
    )


def landing_monitor(late_after_days: int) -> Summary:
    """Define the total, invalid and late counts of parsed booking rows per UTC landing date."""
    landed_day = utc_date("landed_at")
    delay_days = F.datediff(landed_day, "booking_date")
    return Summary(
        "landing_monitor",
        source="reservations",
        key={"landed_day": landed_day},
        sums={
            "n_rows": F.lit(1),
            "n_invalid": RESERVATION_RULES.rejection().isNotNull().cast("int"),
            "n_late": F.when(delay_days > late_after_days, 1).otherwise(0),
        },
        maxima={"max_delay_days": delay_days},
    )
