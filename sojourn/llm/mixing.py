"""Mixing sources to target weights by capped water-filling, in built-in functions.

Each source is offered a share of the budget by its weight. A source that would exceed its epochs is
clamped, and the excess goes to the others by weight until none is above. Every document is then
taken once per whole epoch, and a seeded draw picks those that are taken once more.

Sources are a table like any other and are never collected; nor does any task sort a source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm import texts
from sojourn.llm.frames import join_results
from sojourn.llm.workspace import Workspace, materialize
from sojourn.operators.joins import SALT_BUCKETS, lookup
from sojourn.operators.ordering import with_running_total

_DRAW_BITS = 60
# The cut-off draw is found by its leading 12 bits, then 24, then all.
_SEARCH_BITS = (12, 24, _DRAW_BITS)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    Sizes are counts of tokens between white space. The sources share ``budget`` times the size of
    the corpus, or less if all reach ``max_epochs``. A source's copies miss its target by at most
    half a document, where repeated rows are drawn together and count as one document.

    ``weights`` has a ``source`` and a ``weight``. Null is a source like any other. A source without
    a positive weight and a document without tokens get no copies. Reruns with one seed agree.
    """
    size = texts.count_matches(texts.TOKEN, texts.text())
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    with Workspace(docs.sparkSession) as workspace:
        draws = workspace.store(
            docs.select(_source_join_key(), draw.alias("draw"), size.alias("size"))
        )
        sources = workspace.store(_join_source_weights(draws, weights))
        targets = _water_fill(sources, budget, max_epochs)
        plan = materialize(
            targets.join(
                _find_sampling_thresholds(draws, targets, workspace), "key", "left"
            )
        )

    def outputs(found: Column) -> dict[str, Column]:
        copies = found.epochs + F.when(draw < found.cut_off, 1).otherwise(0)
        return {
            "source_size": found.source_size,
            "target": found.target,
            "copies": F.when(F.col("size") > 0, copies).otherwise(0),
        }

    return join_results(
        docs.withColumn("size", size),
        _source_join_key(),
        plan,
        outputs,
        salts=SALT_BUCKETS,
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document once per copy, with its ``epoch`` counted from 1."""
    epochs = F.when(
        F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int"))
    )
    return mixed.withColumn("epoch", F.explode(epochs))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in code point order, with null last."""
    sources = docs.select("source").distinct()
    placed = with_running_total(
        sources, "place", F.lit(1), [F.asc_nulls_last("source")]
    )
    turn = ((F.col("place") - 1) % len(cycle)).cast("int")
    return placed.select(
        "source", F.get(F.lit(list(map(float, cycle))), turn).alias("weight")
    )


def _source_join_key() -> Column:
    """The source as a join key under which null matches null."""
    return F.struct("source").alias("key")


def _join_source_weights(draws: DataFrame, weights: DataFrame) -> DataFrame:
    given = weights.groupBy(_source_join_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sizes = draws.groupBy("key").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    return sizes.join(given, "key", "left").withColumn("weight", weight)


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Raise the ``target`` per unit of weight until the budget is spent. A step is one sum."""
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    total = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = weight * level >= cap
        sums = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight)))
        held, open_weight = sums.first()
        raised = (total - (held or 0)) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    target = F.least(weight * level, cap)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return sources.select(
        "key", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _find_sampling_thresholds(
    draws: DataFrame, targets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Per source, the draw below which documents fill the part epoch as nearly as they can.

    This is a weighted quantile. Each step sums the sizes by some leading bits of the draws and
    goes on with the one range in which the missing size runs out.
    """
    missing = F.col("target") - F.col("epochs") * F.col("source_size")
    search = targets.select("key", F.lit(0).alias("chosen"), missing.alias("missing"))
    known = 0
    for bits in _SEARCH_BITS:
        within = F.shiftright("draw", _DRAW_BITS - known) == F.col("chosen")
        ranges = (
            lookup(draws, search.select("key", "chosen", "missing"), "key", "inner")
            .filter(within)
            .groupBy(
                "key",
                "missing",
                F.shiftright("draw", _DRAW_BITS - bits).alias("chosen"),
            )
            .agg(F.sum("size").alias("size"))
        )
        before = F.sum("size").over(
            Window.partitionBy("key").orderBy("chosen")
        ) - F.col("size")
        narrowed = ranges.withColumn("missing", F.col("missing") - before)
        search = workspace.store(narrowed.filter("missing >= 0 AND missing < size"))
        known = bits
    return search.selectExpr("key", "chosen + if(2 * missing >= size, 1, 0) AS cut_off")
