"""Tests that recommendations stay exact when neighbour lists are pruned before the join."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sojourn.operators import recommendations
from tests.helpers import assert_same_rows, to_tuples


def brute_force_recommendations(baskets: dict[str, set[str]], top_n: int):
    clients_by_dest = defaultdict(set)
    for client, booked in baskets.items():
        for dest in booked:
            clients_by_dest[dest].add(client)

    def score(dest, source):
        overlap = len(clients_by_dest[dest] & clients_by_dest[source])
        return (
            -overlap / len(clients_by_dest[dest] | clients_by_dest[source]),
            dest,
            source,
            overlap,
        )

    for client, booked in baskets.items():
        ranked = sorted(
            min(score(d, s) for s in booked) for d in clients_by_dest.keys() - booked
        )
        for rank, (neg_jaccard, dest, source, overlap) in enumerate(
            ranked[:top_n], start=1
        ):
            if overlap:
                yield client, rank, dest, -neg_jaccard, source, overlap


@pytest.mark.parametrize("top", [1, 3])
def test_neighbour_pruning_matches_brute_force_even_for_large_baskets(
    spark, monkeypatch, top
):
    rng = random.Random(0)
    dests = [f"{letter}{n}" for letter in "aZé" for n in range(10)]
    sizes = [1, 2, 3, 4, 5, 6, 9] * 8 + [20, 27, 29, 30]
    baskets = {f"CLI{n}": set(rng.sample(dests, size)) for n, size in enumerate(sizes)}
    visits = [(client, dest) for client, booked in baskets.items() for dest in booked]
    original_lookup = recommendations.lookup
    max_neighbour_counts = []

    def lookup_spy(fact_df, dim_df, *args):
        if "neighbours" in dim_df.columns:
            max_neighbour_counts.append(
                dim_df.agg(F.max(F.size("neighbours"))).first()[0]
            )
        return original_lookup(fact_df, dim_df, *args)

    monkeypatch.setattr(recommendations, "lookup", lookup_spy)
    visits_df = spark.createDataFrame(visits, "client_id string, destination string")
    suggestions_df = recommendations.suggest_destinations(visits_df, top)
    assert_same_rows(
        to_tuples(suggestions_df), brute_force_recommendations(baskets, top)
    )
    assert max(max_neighbour_counts) == top + 3
