"""Behavioural client segmentation using k-means on the scaled client profiles.

Fitting reads the profiles several times, so checkpoint them first. The five scaled features are
cached during fitting; partitions lost with an executor are recomputed from that checkpoint.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.functions.literals import create_literal_df
from sojourn.operators import kmeans
from sojourn.operators.clients import (
    FEATURES,
    MEAN_FEATURES,
    SCALED_FEATURES,
    Scaling,
    has_finite_features,
)

NUM_SEGMENTS = 4
SEED = 42

_MODEL_COLUMNS = {
    "feature": "string",
    "mean": "double",
    "deviation": "double",
    "centres": "array<double>",
}
_COMPARISON_COLUMNS = {
    "k": "int",
    "n_clients": "bigint",
    "cost": "double",
    "silhouette": "double",
    "smallest_segment": "bigint",
    "is_best": "boolean",
}


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and cluster centres in scaled feature space; row ``n`` is segment ``n``."""

    scaling: Scaling
    centres: kmeans.Centres

    @classmethod
    def numbered(
        cls, scaling: Scaling, centres: Sequence[Sequence[float]]
    ) -> "SegmentModel":
        """Build a model with centres sorted by coordinate, so similar data gets stable segment ids."""
        return cls(
            scaling, np.array(sorted(centres, key=lambda c: np.round(c, 11).tolist()))
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "SegmentModel":
        """Load a model serialized by ``to_table``."""
        by_feature = {row.feature: row[1:] for row in model_df.take(len(FEATURES))}
        means, deviations, coordinates = zip(*(by_feature[name] for name in FEATURES))
        return cls(Scaling(means, deviations), np.array(coordinates).T)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per feature, with its scaling parameters and centre coordinates."""
        coordinates = self.centres.reshape(-1, len(FEATURES)).T.tolist()
        rows = zip(FEATURES, self.scaling.means, self.scaling.deviations, coordinates)
        return create_literal_df(spark, rows, _MODEL_COLUMNS)

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` and the ``distance`` to it, null for incomplete profiles."""
        if not len(self.centres):
            null_value = F.lit(None)
            return profiles.withColumns(
                {
                    "segment": null_value.cast("int"),
                    "distance": null_value.cast("double"),
                }
            )
        scaled = profiles.withColumns(self.scaling.z_scores())
        is_complete = has_finite_features()
        return kmeans.assign(scaled, SCALED_FEATURES, [self.centres]).select(
            *profiles.columns,
            F.when(is_complete, F.col("nearest")).alias("segment"),
            F.when(is_complete, F.sqrt("squared_distance")).alias("distance"),
        )


def fit(profiles: DataFrame, k: int = NUM_SEGMENTS, seed: int = SEED) -> SegmentModel:
    """Fit segments with Spark ML's k-means. The result can vary with the partitioning.

    Spark ML needs two distinct profiles and may leave a cluster empty on small inputs. In that
    case, refit from distinct initial centres so that all ``k`` clusters are used where possible.
    """
    scaling = Scaling.fit(profiles)
    with _cached_points(scaling, profiles) as points:
        if not any(scaling.deviations):
            return SegmentModel.numbered(scaling, points.take(1))
        vectors = VectorAssembler(
            inputCols=list(SCALED_FEATURES), outputCol="features"
        ).transform(points)
        model = KMeans(k=k, seed=seed, maxIter=kmeans.MAX_ITERATIONS).fit(vectors)
        centres = model.clusterCenters()
        if np.count_nonzero(model.summary.clusterSizes) < k:
            initial_centres = kmeans.init_kmeans_plus_plus(points, k, seed)
            [centres] = kmeans.run_lloyd(points, [initial_centres], keep_occupied=True)
    return SegmentModel.numbered(scaling, centres)


def fit_repeatable(profiles: DataFrame, k: int = NUM_SEGMENTS) -> SegmentModel:
    """Fit segments deterministically, initializing the centres from the smallest client ids."""
    scaling = Scaling.fit(profiles)
    initial_centres = (
        scaling.apply(profiles)
        .orderBy(F.asc_nulls_last("client_id"))
        .select(*SCALED_FEATURES)
        .take(k)
    )
    if not initial_centres:
        return SegmentModel.numbered(scaling, [])
    with _cached_points(scaling, profiles) as points:
        [centres] = kmeans.run_lloyd(points, [initial_centres])
    return SegmentModel.numbered(scaling, centres)


def compare_segment_counts(
    profiles: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Report the cost, silhouette and smallest segment size for each k that the data supports.

    The best k has the highest silhouette score, with ties broken by the smallest k.
    """
    with _cached_points(Scaling.fit(profiles), profiles) as points:
        initial_centres = kmeans.init_kmeans_plus_plus(points, max(k_values), seed)
        initializations = [
            initial_centres[:k] for k in sorted(k_values) if k <= len(initial_centres)
        ]
        fitted_centres = kmeans.run_lloyd(points, initializations, keep_occupied=True)
        metrics = kmeans.evaluate(points, fitted_centres) if fitted_centres else []
    best = max(metrics, key=lambda m: m.silhouette, default=None)
    rows = [
        (len(m.sizes), sum(m.sizes), m.cost, m.silhouette, min(m.sizes), m is best)
        for m in metrics
    ]
    return create_literal_df(profiles.sparkSession, rows, _COMPARISON_COLUMNS)


@contextmanager
def _cached_points(scaling: Scaling, profiles: DataFrame) -> Iterator[DataFrame]:
    points = scaling.apply(profiles).select(*SCALED_FEATURES).persist()
    try:
        yield points
    finally:
        points.unpersist()


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Return each segment's size and mean unscaled features, weighting all clients equally."""
    return segments.groupBy("segment").agg(
        F.count("*").alias("n_clients"),
        F.avg("nb_reservations").alias("avg_nb_reservations"),
        *(F.avg(name).alias(name) for name in MEAN_FEATURES),
    )


def with_segment(
    df: DataFrame, segments: DataFrame, output_col: str = "segment"
) -> DataFrame:
    """Add the client's segment as ``output_col``, using a null-safe join so null client ids match."""
    client_segments = segments.select(
        F.col("client_id").alias("_client"), F.col("segment").alias(output_col)
    )
    return df.join(
        client_segments, F.col("client_id").eqNullSafe(F.col("_client")), "left"
    ).drop("_client")


def destination_mix(reservations: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each segment's totals and share per destination, with ``lift`` over its overall share.

    Reservations are pre-aggregated by client and destination to avoid join skew: even an agency
    with a third of all bookings contributes only one row per destination.
    """
    client_totals = reservations.groupBy("client_id", "destination").agg(
        F.count("*").alias("reservations"), F.sum("total_price").alias("revenue")
    )
    segment_totals = scratch.checkpoint(
        with_segment(client_totals, segments)
        .groupBy("destination", "segment")
        .agg(
            F.sum("reservations").alias("reservations"),
            F.count("client_id").alias("n_clients"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Small enough to broadcast: one row per segment, plus one for clients without a segment.
    overall_totals = segment_totals.groupBy(F.col("segment").alias("_segment")).agg(
        F.sum("reservations").alias("_overall")
    )
    overall_share = (
        F.col("_overall") / segment_totals.agg(F.sum("reservations")).scalar()
    )
    share = F.col("reservations") / F.sum("reservations").over(
        Window.partitionBy("destination")
    )
    return (
        segment_totals.withColumn("segment_share", share)
        .join(
            F.broadcast(overall_totals), F.col("segment").eqNullSafe(F.col("_segment"))
        )
        .withColumn("lift", F.col("segment_share") / overall_share)
        .drop("_segment", "_overall")
    )
