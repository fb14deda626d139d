"""Orchestration of the daily refresh and the full rebuild.

Each output is built from its stored upstream tables as soon as they are complete. Independent
outputs run concurrently in one session. Every table is labelled with the run ID, so rerunning
with the same ID resumes the run and skips completed outputs.
"""

import dataclasses
import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target

from sojourn.plans.demand.jobs import publish_demand_forecast
from sojourn.plans.official_stats.jobs import publish_official_nights
from sojourn.plans.reservations.jobs import publish_reservations
from sojourn.plans.reviews.jobs import publish_review_sentiment, publish_reviews
from sojourn.plans.runs import Published, Run
from sojourn.plans.segments.jobs import publish_client_segments
from sojourn.plans.weather.jobs import publish_reservations_weather, publish_weather

log = logging.getLogger(__name__)

BUILT = "built"
KEPT = "kept"
FAILED = "failed"
BLOCKED = "blocked"


class Output(NamedTuple):
    """A published table, the job that builds it and its upstream dependencies."""

    name: str
    job: Callable[[Run], Published]
    needs: tuple[str, ...] = ()


DAILY_OUTPUTS = (
    Output("reservations", publish_reservations),
    Output("client_segments", publish_client_segments, ("reservations",)),
    Output("reviews", publish_reviews),
    Output("reviews_sentiment", publish_review_sentiment, ("reviews",)),
)
ALL_OUTPUTS = (
    *DAILY_OUTPUTS,
    Output("weather", publish_weather),
    Output(
        "reservations_weather",
        publish_reservations_weather,
        ("reservations", "weather"),
    ),
    Output("tourism_stats_officielles", publish_official_nights),
    Output("demand_forecast", publish_demand_forecast, ("reservations",)),
)


class BuildResult(NamedTuple):
    """An output's build status, with the table if it was built or the error if it failed."""

    status: str
    published: Published | None = None
    error: Exception | None = None


class IncompleteRunError(RuntimeError):
    """Raised when outputs fail. ``outcomes`` holds every result; successes remain published."""

    def __init__(self, run_id: str, outcomes: dict[str, BuildResult]):
        statuses = {name: outcome.status for name, outcome in outcomes.items()}
        incomplete = (
            f"{name} {status}"
            for name, status in statuses.items()
            if status in (FAILED, BLOCKED)
        )
        super().__init__(f"{', '.join(incomplete)}. Resume with the run id {run_id}.")
        self.run_id = run_id
        self.outcomes = outcomes


def refresh_curated(run: Run) -> dict[str, BuildResult]:
    """Rebuild reservations then client segments, and reviews then sentiment."""
    return build_outputs(run, DAILY_OUTPUTS)


def rebuild_all_outputs(run: Run) -> dict[str, BuildResult]:
    """Rebuild all eight published outputs."""
    return build_outputs(run, ALL_OUTPUTS)


def rebuild_from_landing(run: Run, name: str) -> Published:
    """Rebuild one output and all of its upstream dependencies."""
    required = {name}
    for output in reversed(ALL_OUTPUTS):
        if output.name in required:
            required.update(output.needs)
    outcomes = build_outputs(
        run, [output for output in ALL_OUTPUTS if output.name in required]
    )
    return outcomes[name].published or run.published(run.table(name))


def build_outputs(run: Run, outputs: Sequence[Output]) -> dict[str, BuildResult]:
    """Build ``outputs``, which must be in topological order, and return each one's result.

    A failure blocks only downstream outputs, and is raised after the rest have finished.
    """
    run = dataclasses.replace(run, run_id=run.run_id or uuid.uuid4().hex[:12])
    log.info("Starting run %s.", run.run_id)
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(outputs)) as pool:
        for output in outputs:
            build_task = inheritable_thread_target(run.spark)(_try_build_output)
            upstream_futures = [futures[name] for name in output.needs]
            futures[output.name] = pool.submit(
                build_task, run, output, upstream_futures
            )
    outcomes = {name: future.result() for name, future in futures.items()}
    for outcome in outcomes.values():
        if outcome.error:
            raise IncompleteRunError(run.run_id, outcomes) from outcome.error
    return outcomes


def _try_build_output(
    run: Run, output: Output, needed: Sequence[Future]
) -> BuildResult:
    upstream_statuses = {future.result().status for future in needed}
    if upstream_statuses & {FAILED, BLOCKED}:
        return BuildResult(BLOCKED)
    try:
        table = run.table(output.name)
        if (
            run.run_id in (write.label for write in table.writes())
            and BUILT not in upstream_statuses
        ):
            table.expose()
            return BuildResult(KEPT)
        return BuildResult(BUILT, output.job(run))
    except Exception as error:
        log.exception("Building %s failed.", output.name)
        return BuildResult(FAILED, error=error)
