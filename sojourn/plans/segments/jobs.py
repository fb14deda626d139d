"""Jobs that segment clients."""

from pyspark.sql import DataFrame

from sojourn import scratch
from sojourn.operators import clients, segmentation
from sojourn.operators.segmentation import SEED, NUM_SEGMENTS, SegmentModel
from sojourn.plans.runs import Published, Run


def publish_client_segments(
    run: Run, k: int = NUM_SEGMENTS, seed: int = SEED, repeatable: bool = False
) -> Published:
    """Rebuild ``client_segments`` and its ``segment_model`` from the curated reservations."""
    reservations = run.table("reservations").read()
    with scratch.temporary_table(clients.client_profiles(reservations)) as profiles:
        if repeatable:
            model = segmentation.fit_repeatable(profiles, k)
        else:
            model = segmentation.fit(profiles, k, seed)
        return publish_fitted_segments(run, model, profiles)


def publish_fitted_segments(
    run: Run, model: SegmentModel, profiles: DataFrame
) -> Published:
    """Save a fitted model and the segment assignments of its training profiles."""
    run.table("segment_model").replace(model.to_table(run.spark), run.run_id)
    published = run.publish("client_segments", model.assign(profiles).drop("distance"))
    report = segmentation.segment_profiles(published.rows).orderBy("segment")
    return published.with_reports(segments=report)


def publish_segment_assignments(run: Run) -> Published:
    """Rebuild ``segment_assignments`` for current clients without refitting the saved model."""
    profiles = clients.client_profiles(run.table("reservations").read())
    published = run.publish(
        "segment_assignments", assign_from_stored_model(run, profiles)
    )
    transitions = published.rows.groupBy("previous_segment", "segment").count()
    return published.with_reports(
        moves=transitions.orderBy("previous_segment", "segment")
    )


def assign_from_stored_model(run: Run, profiles: DataFrame) -> DataFrame:
    """Return each client's nearest segment in the saved model and their segment at fit time."""
    model = SegmentModel.from_table(run.table("segment_model").read())
    previous = run.table("client_segments").read()
    assigned = segmentation.with_segment(
        model.assign(profiles), previous, "previous_segment"
    )
    return assigned.select("client_id", "previous_segment", "segment", "distance")
