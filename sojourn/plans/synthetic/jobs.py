"""A job that generates synthetic reservations for demos and load tests."""

import datetime

from pyspark.sql import functions as F

from sojourn.operators import booking_reports, synthetic
from sojourn.plans.reservations.jobs import sort_by_booking_order
from sojourn.plans.runs import Published, Run
from sojourn.sources import dimensions, feeds

DEFAULT_RESERVATION_COUNT = 25_000


def generate_reservations(
    run: Run,
    rows: int = DEFAULT_RESERVATION_COUNT,
    first_day: datetime.date = synthetic.FIRST_DAY,
    last_day: datetime.date = synthetic.LAST_DAY,
    seed: int = synthetic.SEED,
) -> Published:
    """Overwrite the feed's generated CSV files with synthetic reservations in booking order."""
    reservations = synthetic.synthesize_reservations(
        rows,
        dimensions.destinations(run.spark, run.landing),
        dimensions.nationalities(run.spark, run.landing),
        first_day,
        last_day,
        seed,
    )
    landed = run.land(feeds.RESERVATIONS, sort_by_booking_order(reservations))
    counts = booking_reports.reservations_by_destination(landed.rows)
    return landed.with_reports(
        by_destination=counts.orderBy(F.desc("reservations"), "destination")
    )
