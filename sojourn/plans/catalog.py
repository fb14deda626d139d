"""Registry of jobs and queries, keyed by name."""

import inspect
from collections.abc import Callable

from sojourn.plans.demand import jobs as demand_jobs
from sojourn.plans.demand import queries as demand
from sojourn.plans.landing import jobs as landing_jobs
from sojourn.plans.landing import queries as landing
from sojourn.plans.official_stats import jobs as stats_jobs
from sojourn.plans.official_stats import queries as stats
from sojourn.plans.refresh import dashboards
from sojourn.plans.refresh import queries as refresh
from sojourn.plans.reservations import jobs as reservation_jobs
from sojourn.plans.reservations import queries as reservations
from sojourn.plans.reviews import jobs as review_jobs
from sojourn.plans.reviews import queries as reviews
from sojourn.plans.segments import jobs as segment_jobs
from sojourn.plans.segments import queries as segments
from sojourn.plans.synthetic import jobs as synthetic_jobs
from sojourn.plans.synthetic import queries as synthetic
from sojourn.plans.weather import jobs as weather_jobs
from sojourn.plans.weather import queries as weather

JOBS: dict[str, Callable] = {
    job.__name__: job
    for job in (
        synthetic_jobs.generate_reservations,
        landing_jobs.curate_landed_files,
        reservation_jobs.publish_reservations,
        reservation_jobs.publish_reservation_rejects,
        reservation_jobs.publish_client_sketches,
        reservation_jobs.publish_reservation_history,
        reservation_jobs.publish_bookings_as_of,
        reservation_jobs.update_current_bookings,
        reservation_jobs.update_reservation_months,
        reservation_jobs.export_reservations,
        review_jobs.publish_reviews,
        review_jobs.publish_review_sentiment,
        review_jobs.publish_default_vocabulary,
        review_jobs.publish_external_sentiment,
        review_jobs.update_review_sentiment,
        review_jobs.train_sentiment_model,
        review_jobs.publish_predicted_sentiment,
        weather_jobs.ingest_weather,
        weather_jobs.publish_weather,
        weather_jobs.publish_reservations_weather,
        weather_jobs.update_current_weather,
        stats_jobs.publish_clean_stats,
        stats_jobs.publish_official_nights,
        segment_jobs.publish_client_segments,
        segment_jobs.publish_segment_assignments,
        demand_jobs.publish_demand_forecast,
        demand_jobs.publish_demand_coefficients,
        dashboards.publish_dashboard_tables,
    )
}

_QUERY_MODULES = (
    reservations,
    reviews,
    weather,
    stats,
    segments,
    demand,
    landing,
    synthetic,
    refresh,
)
QUERIES: dict[str, Callable] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
