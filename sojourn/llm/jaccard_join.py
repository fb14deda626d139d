"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix join.

See Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", VLDB 2012. With shingles sorted by
ascending frequency, two similar sets must share a shingle in their prefixes. Sets are grouped by
prefix and size; group pairs are filtered, then expanded to their members and verified.

A cluster of 1,000 near duplicates has half a million edges, but 999 are enough to connect it. The
join therefore runs in two passes: first against one leader group per prefix shingle, then over all
remaining pairs in different components. No component is missed.

Shingles are compared as 64-bit hashes. Text is split on ASCII whitespace, and only A-Z is
lowercased. A text shorter than the shingle length yields a single shingle; a text without words
yields none and never matches.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm import texts
from sojourn.llm.components import find_connected_components
from sojourn.llm.frames import (
    join_results,
    prefilter_by_keys,
    pack_extra_columns,
    restore_columns,
)
from sojourn.llm.workspace import Workspace, materialize
from sojourn.operators.dedup import keep_first
from sojourn.operators.joins import skew_aware_left_join

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITMAP_BITS = 2048


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Two documents are connected when their similarity is at least ``threshold``. A document without
    words is its own component. Rows with a null id match normally but never supply a component id.
    """
    components = _compute_duplicate_components(docs, threshold, shingle_words)

    def build_columns(result: Column) -> dict[str, Column]:
        component_id = F.when(result.n > 0, result.component_id).otherwise(
            F.col("doc_id")
        )
        return {"n_shingles": result.n, "component_id": component_id}

    return join_results(docs, texts.text_digest(), components, build_columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each component, without adding columns.

    Documents without words are kept. If every id in a component is null, only exact duplicates are
    removed. Texts are shuffled once, by digest and id, which spreads duplicates across partitions.
    """
    canonical_key = F.struct("digest", F.col("component_id").alias("doc_id"))
    canonical_df = _compute_duplicate_components(docs, threshold, shingle_words).select(
        canonical_key.alias("key"), "n"
    )
    key = F.struct(texts.text_digest().alias("digest"), "doc_id")
    deduped = keep_first(
        pack_extra_columns(docs).withColumn("key", key), ["key"], ["to_json(others)"]
    )
    should_keep = F.col("n").isNotNull() | ~texts.text().rlike(texts.TOKEN)
    return restore_columns(
        deduped.join(canonical_df, "key", "left").filter(should_keep), docs
    )


def _compute_duplicate_components(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    with Workspace(docs.sparkSession) as workspace:
        join = _PrefixJoin(
            workspace, Fraction(threshold).limit_denominator(10**6), shingle_words
        )
        return materialize(join.components(docs))


class _PrefixJoin:
    """A prefix-filtered similarity self-join over distinct texts, keyed by ``text_id``."""

    def __init__(self, workspace: Workspace, threshold: Fraction, shingle_words: int):
        self.store = workspace.store
        self.workspace = workspace
        self.threshold = threshold
        self.shingle_words = shingle_words

    def components(self, docs: DataFrame) -> DataFrame:
        """Return the shingle set size ``n`` and the ``component_id`` for each text digest."""
        df = docs.select(texts.text_digest().alias("digest"), "doc_id", "text")
        with Workspace(docs.sparkSession) as temp_workspace:
            distinct = self.store(
                self._screened(temp_workspace.store(self._distinct_texts(df)))
            )
        sets = self.store(
            self._sets(df, distinct.filter("may_link").select("digest", "text_id"))
        )
        members = self.store(self._prefixes(sets))
        roots = members.selectExpr("text_id", "text_id AS root")
        for generate_candidates in (
            self._pairs_with_leaders,
            self._pairs_across_components,
        ):
            pairs = self.store(generate_candidates(members.join(roots, "text_id")))
            roots = self.store(self._connect(roots, self._verified(pairs, sets)))

        with_roots = self.store(distinct.join(roots, "text_id", "left"))
        matched = with_roots.filter("root IS NOT NULL")
        component_ids = matched.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        singletons = with_roots.filter("root IS NULL").withColumn(
            "component_id", F.col("doc_id")
        )
        result = skew_aware_left_join(matched, component_ids, ["root"]).unionByName(
            singletons
        )
        return result.select("digest", "n", "component_id")

    def _distinct_texts(self, df: DataFrame) -> DataFrame:
        """Return the set size and a hash-range sample of shingles for each distinct text.

        The sample fraction is set well above the fraction of shingles in a prefix.
        """
        sample_fraction = min(
            Fraction(5, 3) * (1 - self.threshold) + Fraction(1, 50), 1
        )
        shingled = df.select(
            "digest", "doc_id", self._shingled(sample_fraction).alias("set")
        )
        return (
            shingled.groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), F.first("set").alias("set"))
            .selectExpr("digest", "doc_id", "set.n", "set.shingles AS sample")
            .withColumn("text_id", F.monotonically_increasing_id())
        )

    def _screened(self, distinct: DataFrame) -> DataFrame:
        """Add ``may_link``, false for texts with no shingles or enough unique ones to fill a prefix.

        Shingle counts are exact within any part of the hash range, so counting only the sample
        rules out most texts at a fraction of the shuffle cost.
        """
        unique_counts = (
            distinct.select("text_id", F.explode("sample").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("text_id").alias("text_id"))
            .filter("holders = 1")
            .groupBy("text_id")
            .agg(F.count("*").alias("n_unique"))
        )
        prefix_may_match = F.coalesce("n_unique", F.lit(0)) < self._prefix_length(
            F.col("n")
        )
        with_counts = distinct.drop("sample").join(unique_counts, "text_id", "left")
        return with_counts.withColumn("may_link", (F.col("n") > 0) & prefix_may_match)

    def _sets(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        matched = (
            df.join(keys_df, "digest")
            .groupBy("text_id")
            .agg(F.first("text").alias("text"))
        )
        return matched.select("text_id", self._shingled(1).alias("set")).select(
            "text_id", "set.*"
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Compute each set's ``prefix``, ``group`` key and ``shared`` shingle count.

        Unique shingles sort first and never match, so only their count is kept. Equal-sized sets
        that differ only in unique shingles share a ``twins`` key and overlap any third set equally.
        """
        postings = sets.select("text_id", "n", F.explode("shingles").alias("shingle"))
        shared_shingles = self.store(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        by_frequency = F.sort_array(
            F.collect_list(F.struct("count", "shingle"))
        ).shingle
        shared_prefix_length = self._prefix_length(F.col("n")) - (
            F.col("n") - F.col("shared")
        )

        def build_group_key(shingles_col: str) -> Column:
            return F.struct(
                "n", *(F.xxhash64(F.lit(seed), shingles_col) for seed in (0, 1))
            )

        return (
            postings.join(shared_shingles, "shingle")
            .repartition("text_id")
            .groupBy("text_id", "n")
            .agg(F.count("*").alias("shared"), by_frequency.alias("ordered"))
            .filter(shared_prefix_length > 0)
            .withColumn(
                "prefix", F.slice("ordered", 1, shared_prefix_length.cast("int"))
            )
            .withColumns(
                {
                    "group": build_group_key("prefix"),
                    "twins": build_group_key("ordered"),
                }
            )
            .withColumn(
                "bitmap", F.arrow_udf(_build_bitmaps, "array<bigint>")("ordered")
            )
            .drop("ordered")
        )

    def _pairs_with_leaders(self, members: DataFrame) -> DataFrame:
        """Pair each group's members with the leader most likely to match per prefix shingle."""
        groups = self._groups(members, "group")
        postings = self._postings(groups)
        max_overlap_ratio = (F.col("rest") / F.col("n")).alias("promise")
        best = postings.groupBy("shingle").agg(
            F.max(F.struct(max_overlap_ratio, "leader", "n", "rest")).alias("b")
        )
        pairs = skew_aware_left_join(postings, best, ["shingle"]).filter(
            self._within_reach()
        )
        return self._expanded(
            pairs.select("leader", "b.leader"), groups, members, "group"
        )

    def _pairs_across_components(self, members: DataFrame) -> DataFrame:
        """Generate candidates from all group pairs that pass the filters and are not yet connected.

        Grouping by ``twins`` lets the bitmap filter prune near misses inside the join. A shingle's
        ``main`` component is never paired with itself. The smaller set of a pair must meet the
        threshold against its own size, so it can be indexed by a shorter prefix.
        """
        common_root = F.when(F.min("root") == F.max("root"), F.min("root")).alias(
            "root"
        )
        groups = self._groups(
            members, "twins", common_root, F.first("bitmap").alias("bitmap")
        )
        postings = self._postings(groups, "root")
        n = F.col("n")
        is_indexed = self._enough(F.col("rest"), n, n)
        shingle_stats = (
            postings.groupBy("shingle", "root")
            .agg(F.count_if(is_indexed).alias("entries"))
            .groupBy("shingle")
            .agg(
                F.max_by("root", "entries").alias("main"),
                F.expr(
                    "sum(entries) > 0 AND (count(*) > 1 OR count(root) = 0) AS contested"
                ),
            )
        )
        candidates = self.store(
            postings.join(self.store(shingle_stats.filter("contested")), "shingle")
            .join(groups.select("leader", "shared", "bitmap"), "leader")
            .withColumn("side", F.expr("(root = main) IS TRUE"))
        )
        index = candidates.filter(is_indexed).select(
            "shingle", "side", F.struct("*").alias("b")
        )
        probe_sides = F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("side"))))
        hamming_sql = " + ".join(
            f"bit_count(bitmap[{i}] ^ b.bitmap[{i}])" for i in range(_BITMAP_BITS // 64)
        )
        max_overlap = F.expr(f"(shared + b.shared - ({hamming_sql})) div 2")
        pairs = self.store(
            candidates.withColumn("side", probe_sides)
            .join(index, ["shingle", "side"])
            .filter("(root = b.root) IS NOT TRUE AND b.n <= n")
            .filter(self._within_reach() & self._enough(max_overlap, n, F.col("b.n")))
            .selectExpr("leader AS a", "b.leader AS b")
            .distinct()
        )
        return self._expanded(
            pairs.union(pairs.select("b", "a")), groups, members, "twins"
        )

    def _groups(self, members: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
        aggs = [F.first(name).alias(name) for name in ("n", "shared", "prefix")]
        return self.store(
            members.groupBy(key).agg(
                F.min("text_id").alias("leader"), *aggs, *extra_aggs
            )
        )

    @staticmethod
    def _postings(groups: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per prefix shingle.

        ``rest`` is an upper bound on the overlap when this is the first shingle two sets share.
        """
        exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
        return exploded.selectExpr(
            "shingle", "leader", "n", "shared - place AS rest", *extra_cols
        )

    def _within_reach(self) -> Column:
        """Return whether a posting and the posting ``b`` pass the length and positional filters."""
        return self._enough(F.least("rest", "b.rest"), F.col("n"), F.col("b.n"))

    @staticmethod
    def _expanded(
        pairs: DataFrame, groups: DataFrame, members: DataFrame, key: str
    ) -> DataFrame:
        """Expand leader pairs, pairing each member of the first group with the second leader."""
        membership = members.join(groups.select(key, "leader"), key).select(
            "leader", "text_id"
        )
        joined = pairs.toDF("leader", "other").distinct().join(membership, "leader")
        pair_exprs = "least(text_id, other) AS a", "greatest(text_id, other) AS b"
        return joined.filter("text_id != other").selectExpr(*pair_exprs).distinct()

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        filtered = prefilter_by_keys(
            sets, pairs.select(F.explode(F.array("a", "b")).alias("text_id"))
        )
        for side in ("a", "b"):
            side_df = filtered.selectExpr(
                f"text_id AS {side}", f"struct(n, shingles) AS {side}_set"
            )
            pairs = pairs.join(side_df, side)
        overlap = F.size(F.array_intersect("a_set.shingles", "b_set.shingles")).cast(
            "bigint"
        )
        is_similar = self._enough(overlap, F.col("a_set.n"), F.col("b_set.n"))
        return pairs.filter(is_similar).select("a", "b")

    def _connect(self, roots: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge the components connected by ``edges`` and return the updated roots."""
        for side in ("a", "b"):
            edges = edges.join(
                roots.selectExpr(f"text_id AS {side}", f"root AS {side}_root"), side
            )
        merged = find_connected_components(
            edges.select("a_root", "b_root"), self.workspace
        )
        remapped = roots.join(merged.toDF("root", "new_root"), "root", "left")
        return remapped.select("text_id", F.coalesce("new_root", "root").alias("root"))

    def _prefix_length(self, n: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            F.call_function("div", n * (denominator - numerator), F.lit(denominator))
            + 1
        )

    def _enough(self, overlap: Column, n_a: Column, n_b: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= (n_a + n_b) * numerator

    def _shingled(self, sample_fraction: Fraction | int) -> Column:
        """Return the full set size ``n`` and the ``shingles`` in a fraction of the hash range."""
        length = self.shingle_words
        max_hash = np.uint64(int(sample_fraction * (2**64 - 1)))

        @F.arrow_udf("n bigint, shingles array<bigint>")
        def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                sizes, samples = [], []
                for value in batch:
                    hashes = _hash_shingles(value.as_py(), length)
                    sizes.append(len(hashes))
                    samples.append(hashes[hashes <= max_hash].view(np.int64))
                fields = [
                    pa.array(sizes, pa.int64()),
                    pa.array(samples, pa.list_(pa.int64())),
                ]
                yield pa.StructArray.from_arrays(fields, ["n", "shingles"])

        return compute_shingles(texts.text().cast("binary"))


def _hash_shingles(text: bytes, length: int) -> np.ndarray:
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(words):
        return words
    length = min(length, len(words))
    hashes = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(length):
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER + words[
            offset : offset + len(hashes)
        ]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _build_bitmaps(sets: pa.Array) -> pa.Array:
    """Build an XOR bitmap for each set by flipping one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    See Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins", 2020.
    """
    bitmaps = (
        np.bincount(row.values.to_numpy() % _BITMAP_BITS, minlength=_BITMAP_BITS) % 2
        for row in sets
    )
    return pa.array(
        [np.packbits(bits).view(np.int64) for bits in bitmaps], pa.list_(pa.int64())
    )
