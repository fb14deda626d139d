"""Queries on clients and their segments."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.operators import clients, recommendations, segmentation
from sojourn.operators.clients import PROFILE_INPUTS, Scaling
from sojourn.plans import inputs
from sojourn.plans.refresh.jobs import rebuild_from_landing
from sojourn.plans.runs import Run
from sojourn.plans.segments import jobs

MODEL_FITTED_AT = datetime.datetime(2026, 1, 1, tzinfo=datetime.UTC)


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five booking behaviour features per client."""
    return clients.client_profiles(
        inputs.reservations(spark, data_dir, *PROFILE_INPUTS)
    )


def standardize_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the five features to z-scores for clients with complete profiles."""
    profiles = scratch.checkpoint(client_profiles(spark, data_dir))
    return Scaling.fit(profiles).apply(profiles)


def segment_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment table, assigning each client profile to one of four segments."""
    return rebuild_from_landing(Run.in_scratch(spark, data_dir), "client_segments").rows


def segment_clients_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment client profiles deterministically, with the same result on any Spark cluster."""
    return _repeatable_segments(client_profiles(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and typical booking behaviour of each deterministic segment."""
    return segmentation.segment_profiles(segment_clients_repeatable(spark, data_dir))


def segment_destination_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each destination's reservations and revenue by deterministic segment."""
    reservations = scratch.checkpoint(
        inputs.reservations(spark, data_dir, *PROFILE_INPUTS, "destination")
    )
    segments = _repeatable_segments(clients.client_profiles(reservations))
    return segmentation.destination_mix(reservations, segments)


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models with two to eight segments by clustering cost and silhouette score."""
    return segmentation.compare_segment_counts(
        scratch.checkpoint(client_profiles(spark, data_dir))
    )


def assign_segments(
    spark: SparkSession, data_dir: str, fitted_at: datetime.datetime = MODEL_FITTED_AT
) -> DataFrame:
    """Fit and save a model on data as of ``fitted_at``, then use it to segment current clients.

    Deduplication keeps the earliest landed record of each reservation, so filtering on
    ``landed_at`` exactly reproduces the curated table at that point in time.
    """
    reservations = scratch.checkpoint(
        inputs.reservations(spark, data_dir, *PROFILE_INPUTS, "landed_at")
    )
    snapshot = reservations.filter(F.col("landed_at") < fitted_at)
    profiles = scratch.checkpoint(clients.client_profiles(snapshot))
    run = Run.in_scratch(spark, data_dir)
    jobs.publish_fitted_segments(run, segmentation.fit_repeatable(profiles), profiles)
    return jobs.assign_from_stored_model(run, clients.client_profiles(reservations))


def recommend_destinations(
    spark: SparkSession, data_dir: str, top: int = recommendations.SUGGESTIONS
) -> DataFrame:
    """Recommend destinations each client has not yet booked, based on similar clients' bookings."""
    reservations = inputs.reservations(spark, data_dir, "client_id", "destination")
    return recommendations.suggest_destinations(reservations, top)


def _repeatable_segments(profiles: DataFrame) -> DataFrame:
    profiles = scratch.checkpoint(profiles)
    return segmentation.fit_repeatable(profiles).assign(profiles).drop("distance")
