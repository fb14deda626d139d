"""URL filtering with an allow/block list and association rules mined from labelled URLs.

Spark's FP-growth finds frequent token itemsets among unwanted URLs. Itemsets that meet the
confidence threshold and are not implied by a more general rule become rules, as in Li, Han and Pei,
"CMAR", ICDM 2001. When URLs share too many tokens to enumerate all itemsets, a level-wise search
finds the same rules. Rules are matched through an inverted index on their rarest token.
All processing runs in the JVM.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm import texts, urls
from sojourn.llm.frames import join_results
from sojourn.llm.workspace import Workspace, materialize
from sojourn.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
# FP-growth enumerates up to 2^n itemsets for n tokens. This threshold only selects the mining
# algorithm and does not affect the result.
_SMALL_BASKET_SIZE = 12
_METRIC_COLUMNS = ("support", "n_wanted", "confidence")


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.02,
    min_count: int = 5,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine association rules from examples with a ``url`` and an ``unwanted`` label.

    Each rule has ``tokens``, ``support`` and ``confidence``. Its tokens must co-occur in at least
    ``min_count`` unwanted URLs and in at least a ``min_support`` fraction of them. Of all examples
    containing the tokens, at least a ``min_confidence`` fraction must be unwanted. Examples are
    deduplicated, and those with a null label are ignored.

    All qualifying itemsets are returned, except supersets of another rule. A token that is a rule
    on its own is therefore not extended. Tokens that occur in exactly the same URLs are mined as
    a single item.
    """
    labelled = (
        examples.select("url", "unwanted").filter("unwanted IS NOT NULL").distinct()
    )
    is_confident = F.col("confidence") >= min_confidence
    with Workspace(examples.sparkSession) as workspace:
        baskets = workspace.store(labelled.withColumn("basket", url_tokens()))
        n_unwanted = baskets.filter("unwanted").count()
        min_support_count = max(math.ceil(min_support * n_unwanted), min_count, 1)
        tokens = baskets.select("url", "unwanted", F.explode("basket").alias("token"))
        token_groups = workspace.store(
            _group_frequent_tokens(tokens, min_support_count)
        )
        singletons = token_groups.select(
            F.array("token").alias("tokens"), "token", *_METRIC_COLUMNS
        )
        low_confidence, rules = singletons.filter(~is_confident), singletons.filter(
            is_confident
        )
        pruned_baskets = workspace.store(
            lookup(tokens, low_confidence.select("token"), "token", "inner")
            .groupBy("url", "unwanted")
            .agg(F.collect_list("token").alias("basket"))
            .filter(F.size("basket") > 1)
            .drop("url")
        )
        basket_stats = pruned_baskets.filter("unwanted").agg(
            F.count("*"), F.max(F.size("basket"))
        )
        n_baskets, max_basket_size = basket_stats.first()
        if n_baskets >= min_support_count:
            if max_basket_size <= _SMALL_BASKET_SIZE:
                itemsets = _fp_growth(
                    pruned_baskets, (min_support_count - 0.5) / n_baskets, workspace
                )
            else:
                itemsets = _mine_itemsets_levelwise(
                    pruned_baskets,
                    low_confidence,
                    min_support_count,
                    is_confident,
                    workspace,
                )
            rules = rules.unionByName(
                _filter_minimal_rules(workspace.store(itemsets.filter(is_confident)))
            )
        return materialize(_expand_token_groups(workspace.store(rules), token_groups))


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule``, ``confidence`` and ``verdict``.

    A verdict from ``apply_listed_rules`` takes precedence. Otherwise, a URL is blocked if it
    contains all tokens of a mined rule. ``mined_rule`` reports the highest-confidence match.
    """
    baskets = _distinct_urls(pages).withColumn("basket", url_tokens())
    priority = F.struct(
        "confidence", "support", F.array_join("tokens", " ").alias("name")
    )
    results = (
        _match_rules(baskets, mined_rules)
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        verdict = F.coalesce("verdict", F.when(result.isNull(), ALLOW).otherwise(BLOCK))
        best_rule = result.best
        return {
            "verdict": verdict,
            "mined_rule": best_rule["name"],
            "confidence": best_rule.confidence,
        }

    return join_results(
        apply_listed_rules(pages, listed_rules),
        _url(),
        materialize(results),
        build_output_columns,
    )


def apply_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and the best-matching ``rule`` and ``verdict`` (null if unmatched).

    ``listed_rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest rule takes precedence;
    ties prefer the longer host, then a block verdict. A null or malformed URL has an empty host
    and path.
    """
    rules = listed_rules.filter(F.col("host").isNotNull()).select(
        texts.ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host = urls.host(F.col("url"))
    path = urls.path(F.col("url"))
    domains = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    suffixes = (
        _distinct_urls(pages)
        .select("url", host.alias("host"), path.alias("path"))
        .withColumn("domain", F.explode(F.array_distinct(domains)))
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    matches = lookup(suffixes, rules, "domain", "inner").filter(
        F.startswith("path", "prefix")
    )
    best_matches = matches.groupBy("url").agg(F.max(priority).alias("best"))
    results = materialize(best_matches.select("url", "best.rule", "best.verdict"))

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "host": host,
            "path": path,
            "rule": result.rule,
            "verdict": result.verdict,
        }

    return join_results(pages, _url(), results, build_output_columns)


def url_tokens() -> Column:
    """Return the distinct non-numeric words of ``url``, each tagged as host, path or query."""
    url = F.col("url")
    parts = {
        "host": urls.host(url),
        "path": urls.path(url),
        "query": F.regexp_extract(_url(), r"://[^?#]*\?([^#]*)", 1),
    }

    def tokenize_part(name: str, part: Column) -> Column:
        words = F.filter(texts.words(part), lambda word: ~word.rlike(r"^\d+$"))
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(*(tokenize_part(name, part) for name, part in parts.items()))
    )


def _url() -> Column:
    return F.coalesce("url", F.lit(""))


def _distinct_urls(pages: DataFrame) -> DataFrame:
    return pages.select(_url().alias("url")).distinct()


def _rule_metrics() -> list[Column]:
    support = F.count_if("unwanted")
    n_examples = F.count("*")
    metrics = (support, n_examples - support, support / n_examples)
    return [metric.alias(name) for metric, name in zip(metrics, _METRIC_COLUMNS)]


def _group_frequent_tokens(tokens: DataFrame, min_support_count: int) -> DataFrame:
    """Group frequent tokens that occur in exactly the same set of examples.

    Each group lists its ``members`` and is keyed by its smallest ``token``. Example sets are
    compared by their counts and a 128-bit digest to avoid collecting them.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "url", "unwanted")) for seed in (0, 1))
    token_stats = tokens.groupBy("token").agg(
        *_rule_metrics(), F.array(*hashes).alias("digest")
    )
    grouped = token_stats.filter(F.col("support") >= min_support_count).groupBy(
        "digest", *_METRIC_COLUMNS
    )
    return grouped.agg(
        F.min("token").alias("token"), F.collect_list("token").alias("members")
    )


def _fp_growth(
    baskets: DataFrame, min_support: float, workspace: Workspace
) -> DataFrame:
    """Compute metrics for multi-token itemsets that meet ``min_support`` in unwanted baskets."""
    model = FPGrowth(itemsCol="basket", minSupport=min_support).fit(
        baskets.filter("unwanted")
    )
    itemsets = workspace.store(
        model.freqItemsets.select(
            F.sort_array("items").alias("tokens"), F.col("freq").alias("support")
        )
    )
    indexed = workspace.store(_with_rarest_token(itemsets).filter(F.size("tokens") > 1))
    return (
        _match_rules(baskets, indexed).groupBy("tokens", "token").agg(*_rule_metrics())
    )


def _mine_itemsets_levelwise(
    baskets: DataFrame,
    frontier: DataFrame,
    min_support_count: int,
    is_confident: Column,
    workspace: Workspace,
) -> DataFrame:
    """Compute metrics for frequent itemsets that can yield a rule, adding one token per level.

    ``frontier`` initially holds the low-confidence single tokens. An itemset is pruned if a proper
    subset already meets the confidence threshold. It is also pruned if one of its tokens excludes
    no wanted URL, since any extension would have at least the same confidence without that token.
    """
    itemsets = frontier.limit(0)
    extensions = F.filter("basket", lambda token: token > F.element_at("tokens", -1))
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    while not frontier.isEmpty():
        frequent = (
            _match_rules(baskets, frontier.select("tokens", "token"))
            .select("unwanted", "tokens", F.explode(extensions).alias("added"))
            .groupBy(F.array_append("tokens", F.col("added")).alias("tokens"))
            .agg(*_rule_metrics())
            .filter(F.col("support") >= min_support_count)
        )
        subset_stats = frontier.selectExpr(
            "tokens AS part", "struct(support, token, n_wanted) AS smaller"
        )
        next_level = workspace.store(
            frequent.withColumn("part", F.explode(subsets))
            .join(subset_stats, "part")
            .filter("n_wanted < smaller.n_wanted")
            .groupBy("tokens", *_METRIC_COLUMNS)
            .agg(F.min("smaller").token.alias("token"), F.count("*").alias("n_parts"))
            .filter("n_parts = size(tokens)")
            .drop("n_parts")
        )
        itemsets = itemsets.unionByName(next_level)
        frontier = next_level.filter(~is_confident)
    return itemsets


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a proper superset of another rule's tokens."""
    matches = _match_rules(rules.selectExpr("tokens AS basket"), rules)
    redundant = matches.filter(F.size("tokens") < F.size("basket"))
    return rules.join(redundant.selectExpr("basket AS tokens"), "tokens", "left_anti")


def _expand_token_groups(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its token groups' members.

    Each resulting rule is indexed by its rarest ``token``.
    """
    max_rule_size = rules.agg(F.max(F.size("tokens"))).first()[0] or 1
    rule_tokens = rules.withColumn("token", F.explode("tokens"))
    group_lookup = token_groups.select(
        "token", F.struct("support", "members").alias("group")
    )
    expanded = (
        lookup(rule_tokens, group_lookup, "token", "inner")
        .groupBy("tokens", "support", "confidence")
        .agg(F.sort_array(F.collect_list("group")).members.alias("choices"))
    )
    member_columns = [f"member_{i}" for i in range(max_rule_size)]
    for i, name in enumerate(member_columns):
        expanded = expanded.withColumn(name, F.explode_outer(F.get("choices", i)))
    tokens = F.sort_array(F.array_compact(F.array(*member_columns))).alias("tokens")
    return expanded.select(
        tokens, F.col(member_columns[0]).alias("token"), "support", "confidence"
    )


def _with_rarest_token(itemsets: DataFrame) -> DataFrame:
    """Pair each itemset with its lowest-support ``token``, used as the inverted index key."""
    token_counts = itemsets.filter(F.size("tokens") == 1).selectExpr(
        "tokens[0] AS token", "support AS n"
    )
    members = lookup(
        itemsets.withColumn("token", F.explode("tokens")),
        token_counts,
        "token",
        "inner",
    )
    rarest_token = F.min(F.struct("n", "token")).token
    return members.groupBy("tokens").agg(rarest_token.alias("token"))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to every rule whose tokens are a subset of it."""
    basket_tokens = baskets.withColumn("token", F.explode("basket"))
    missing_tokens = F.array_except("tokens", "basket")
    return lookup(basket_tokens, rules, "token", "inner").filter(
        F.size(missing_tokens) == 0
    )
