"""Destination recommendations for each client, using item-based collaborative filtering.

Destinations get integer ids in name order, so pairs are shuffled as two integers and ties are
still broken by name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    lookup,
    skew_aware_left_join,
)
from sojourn.operators.ordering import with_running_total

SUGGESTIONS = 3
# Extra neighbours kept in each shortlist beyond the number of suggestions requested.
SPARE_NEIGHBOURS = 3

# Lookup tables are sized as JSON, which repeats the field names for every neighbour in a list.
_SHORT_LIST_BYTES = 4 * BROADCAST_THRESHOLD_BYTES
_SHORT_LIST_SALTS = 8


def suggest_destinations(reservations: DataFrame, top: int = SUGGESTIONS) -> DataFrame:
    """Return each client's ``top`` unbooked destinations, ranked by similarity to a booked one.

    The score is the Jaccard similarity of the two destinations' client sets.
    """
    bookings = scratch.checkpoint_to_parquet(
        reservations.select("client_id", "destination").dropna()
    )
    destinations = scratch.checkpoint(bookings.select("destination").distinct())
    indexed = with_running_total(
        destinations, "place", F.lit(1), [F.asc("destination")]
    )
    destination_ids = scratch.checkpoint(
        indexed.select("destination", F.col("place").cast("int"))
    )
    baskets = scratch.checkpoint_to_parquet(
        lookup(bookings, destination_ids, "destination", "inner")
        .groupBy("client_id")
        .agg(F.sort_array(F.collect_set("place")).alias("booked"))
    )
    suggestions = _select_suggestions(
        baskets, scratch.checkpoint_to_parquet(_rank_neighbours(baskets, top)), top
    )
    origin_ids = destination_ids.toDF("based_on", "origin")
    return lookup(
        lookup(suggestions, destination_ids, "place"), origin_ids, "origin"
    ).select(
        "client_id",
        "suggestion_no",
        "destination",
        (-F.col("unlikeness")).alias("score"),
        "based_on",
        "shared_clients",
    )


def _rank_neighbours(baskets: DataFrame, top: int) -> DataFrame:
    """List the destinations that share a client with each ``origin``, most similar first.

    A client with n destinations has booked at most n - 1 neighbours of each, so only the first
    ``top`` + n - 1 are needed, where n is the largest basket size among the origin's clients.
    """
    basket_items = baskets.select(
        "booked", F.posexplode("booked").alias("position", "origin")
    )
    origin_stats = scratch.checkpoint(
        basket_items.groupBy("origin").agg(
            F.count("*").alias("clients"),
            (F.max(F.size("booked")) + top - 1).alias("depth"),
        )
    )
    remaining_items = F.slice("booked", F.col("position") + 2, F.size("booked"))
    cooccurrences = (
        basket_items.select(
            F.col("origin").alias("low"), F.explode(remaining_items).alias("high")
        )
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared_clients"))
        .selectExpr(
            "stack(2, low, high, high, low) AS (origin, place)", "shared_clients"
        )
        .repartition("origin")
    )
    neighbour_stats = origin_stats.selectExpr(
        "origin AS place", "clients AS other_clients"
    )
    union_size = F.expr("clients + other_clients - shared_clients")
    rank = F.row_number().over(
        Window.partitionBy("origin").orderBy("unlikeness", "place")
    )
    neighbour = F.struct("unlikeness", "place", "origin", "shared_clients")
    return (
        lookup(lookup(cooccurrences, neighbour_stats, "place"), origin_stats, "origin")
        .withColumn("unlikeness", -F.col("shared_clients") / union_size)
        .withColumn("rank", rank)
        .filter("rank <= depth")
        .groupBy("origin")
        .agg(F.sort_array(F.collect_list(neighbour)).alias("neighbours"))
    )


def _select_suggestions(
    baskets: DataFrame, neighbours: DataFrame, top: int
) -> DataFrame:
    """Select each client's suggestions, using neighbour shortlists where they are sufficient.

    Only clients with too few unbooked destinations in a shortlist are joined to the full lists.
    """
    shortlist_size = top + SPARE_NEIGHBOURS
    shortlists = neighbours.select(
        "origin",
        F.slice("neighbours", 1, shortlist_size).alias("neighbours"),
        (F.size("neighbours") <= shortlist_size).alias("whole"),
    )
    unbooked = F.filter(
        F.slice("neighbours", 1, F.size("booked") + top - 1),
        lambda neighbour: ~F.array_contains("booked", neighbour.place),
    )
    merged_candidates = F.flatten(F.collect_list("offers")).alias("offers")
    candidates = F.slice(unbooked, 1, top).alias("offers")
    is_resolved = F.col("whole") | (F.size("offers") == top)

    def explode_baskets(client_baskets: DataFrame) -> DataFrame:
        return client_baskets.withColumn("origin", F.explode("booked"))

    def get_shortlist_candidates(client_baskets: DataFrame) -> DataFrame:
        return lookup(
            explode_baskets(client_baskets),
            shortlists,
            "origin",
            "inner",
            _SHORT_LIST_BYTES,
            _SHORT_LIST_SALTS,
        ).select("client_id", "booked", "whole", candidates)

    # Candidates are much larger than the baskets, so AQE must not coalesce these partitions by size.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    resolved_candidates = (
        get_shortlist_candidates(baskets.repartition(num_partitions, "client_id"))
        .groupBy("client_id")
        .agg(merged_candidates, F.bool_and(is_resolved).alias("decided"))
        .filter("decided")
        .drop("decided")
    )
    large_baskets = baskets.filter(F.size("booked") - 1 > SPARE_NEIGHBOURS)
    unresolved = (
        get_shortlist_candidates(large_baskets)
        .filter(~is_resolved)
        .select(*baskets.columns)
        .distinct()
    )
    fallback_candidates = (
        skew_aware_left_join(explode_baskets(unresolved), neighbours, ["origin"])
        .select("client_id", candidates)
        .groupBy("client_id")
        .agg(merged_candidates)
    )
    return _select_top_candidates(
        resolved_candidates.unionByName(fallback_candidates), top
    )


def _select_top_candidates(candidates: DataFrame, top: int) -> DataFrame:
    """Return the best candidate in ``offers`` for each of a client's ``top`` distinct destinations."""
    top_destinations = F.slice(F.array_distinct("offers.place"), 1, top)
    best_candidate = F.element_at(
        "offers", F.array_position("offers.place", F.col("place")).cast("int")
    )
    return (
        candidates.withColumn("offers", F.sort_array("offers"))
        .select("*", F.posexplode(top_destinations).alias("position", "place"))
        .select(
            "client_id",
            (F.col("position") + 1).alias("suggestion_no"),
            best_candidate.alias("best"),
        )
        .select("client_id", "suggestion_no", "best.*")
    )
