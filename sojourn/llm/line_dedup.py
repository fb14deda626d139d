"""Cross-document line deduplication by template, using only built-in Spark functions.

Lines are parsed like log messages in He et al., "Drain", ICWS 2017: a fixed-depth tree groups them
by token count and leading tokens, and variable fields within a leaf become wildcards. Drain is
sensitive to input order. Here, variable fields are inferred from counts over the whole leaf, so
the result does not depend on row order or partitioning.
Long lines are also assigned to an exact-match leaf, which requires only two distinct texts.

Only sufficiently frequent leaves are parsed further. Every step is a partial aggregate or a join
that adaptive execution can split, so even a line in a third of all documents does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.text import digest
from sojourn.llm import texts
from sojourn.llm.frames import join_results, prefilter_by_keys
from sojourn.llm.workspace import Workspace, materialize

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 2,
    similarity: float = 0.6,
    keep_first: bool = False,
    long_line: int = 50,
) -> DataFrame:
    """Remove lines with recurring templates from ``text`` and add ``n_lines`` and ``n_dropped``.

    A template is recurring if it appears in at least ``min_documents`` distinct texts, so exact
    duplicate documents count once. Tokens containing a digit are masked, unless that would leave
    the line without letters. Other tokens are masked if they are rare at their position in the
    leaf, provided at least a ``similarity`` fraction of the tokens, and at least ``depth + 2``,
    stay fixed. A line with more than ``long_line`` tokens is also recurring if two distinct texts
    contain it token for token.

    With ``keep_first``, each template's lines are retained in the document with the smallest id.
    Blank lines are retained, and remaining lines keep their order and bytes. Null text stays null
    and counts as zero lines.
    """
    with Workspace(docs.sparkSession) as workspace:
        lines = _assign_line_templates(
            docs, min_documents, depth, similarity, long_line, workspace
        )
        recurring = workspace.store(
            _filter_recurring(lines, min_documents).drop("template")
        )
        dropped = lines.join(recurring, ["digest", "verbatim"])
        if keep_first:
            dropped = dropped.filter(~F.col("doc.doc_id").eqNullSafe(F.col("first_id")))
        results = materialize(
            dropped.groupBy("doc").agg(F.collect_set("number").alias("numbers"))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_lines = F.when(texts.text() == "", 0).otherwise(
            F.regexp_count("text", F.lit("\n")) + 1
        )
        return {
            "text": F.when(result.isNull(), F.col("text")).otherwise(
                _remove_lines(result.numbers)
            ),
            "n_lines": n_lines.cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(result.numbers), F.lit(0)).cast(
                "bigint"
            ),
        }

    return join_results(
        docs, texts.document_key(), results, build_output_columns, salts=1
    )


def find_recurring_templates(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 2,
    similarity: float = 0.6,
    long_line: int = 50,
) -> DataFrame:
    """Return the templates that ``drop_recurring_lines`` would remove.

    The output columns are ``template``, ``n_documents`` and ``first_id``.
    """
    with Workspace(docs.sparkSession) as workspace:
        lines = _assign_line_templates(
            docs, min_documents, depth, similarity, long_line, workspace
        )
        return materialize(
            _filter_recurring(lines, min_documents)
            .groupBy("template")
            .agg(
                F.max("n_documents").alias("n_documents"),
                F.min("first_id").alias("first_id"),
            )
        )


def _assign_line_templates(
    docs: DataFrame,
    min_documents: int,
    depth: int,
    similarity: float,
    long_line: int,
    workspace: Workspace,
) -> DataFrame:
    """Assign a ``template`` to each line (``doc``, ``number``) in a sufficiently frequent leaf."""
    lines = _explode_lines(docs, depth, long_line)
    leaf_counts = lines.groupBy("leaf", "verbatim").count()
    frequent_leaves = workspace.store(
        leaf_counts.filter(F.col("count") >= _enough(min_documents))
    )
    candidates = prefilter_by_keys(lines, frequent_leaves.select("leaf"))
    normalized = workspace.store(
        candidates.select(
            "doc", "number", "leaf", "verbatim", _normalize_line().alias("shape")
        )
    )
    # Join after storing, or Spark would push the join below the Bloom filter and shuffle all lines.
    masked = normalized.filter("NOT verbatim").join(
        frequent_leaves.filter("NOT verbatim"), "leaf", "left_semi"
    )
    shapes = workspace.store(
        masked.groupBy("leaf", "shape")
        .agg(F.count_distinct("doc.text_hash").alias("n_documents"))
        .withColumn("shape_id", F.monotonically_increasing_id())
    )
    templates = workspace.store(
        _infer_templates(shapes, min_documents, depth, similarity, workspace)
    )
    template = F.coalesce("template", "shape").alias("template")
    parsed = masked.join(templates, "shape", "left").select(
        "doc", "number", "verbatim", template
    )
    verbatim = normalized.filter("verbatim").select(
        "doc", "number", "verbatim", "shape"
    )
    return (
        workspace.store(parsed)
        .union(verbatim)
        .withColumn("digest", digest(F.col("template")))
    )


def _explode_lines(docs: DataFrame, depth: int, long_line: int) -> DataFrame:
    """Emit each non-blank line with its ``leaf`` key, plus a ``verbatim`` row for long lines."""
    keyed = docs.select(texts.document_key().alias("doc"), "text")
    lines = keyed.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )

    def build_leaf_keys(tokens: Column) -> Column:
        size = F.size(tokens)
        prefix = _mask_numbers(F.array_join(F.slice(tokens, 1, depth), " "))
        leaf_key = F.xxhash64(size, prefix)
        long_line_keys = F.array(leaf_key, F.xxhash64(tokens))
        return F.when(size > long_line, long_line_keys).when(
            size > 0, F.array(leaf_key)
        )

    leaf_keys = F.posexplode(
        texts.let(_tokenize(F.col("line")), build_leaf_keys)
    ).alias("verbatim", "leaf")
    return lines.select("*", leaf_keys).withColumn("verbatim", F.col("verbatim") == 1)


def _enough(min_documents: int) -> Column:
    return F.when(F.col("verbatim"), min(2, min_documents)).otherwise(min_documents)


def _tokenize(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(texts.TOKEN), 0)


def _mask_numbers(line: Column) -> Column:
    return F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)


def _normalize_line() -> Column:
    """Collapse whitespace; mask numbers unless the line is verbatim or no letters would remain."""

    def apply_mask(line: Column) -> Column:
        masked = texts.let(
            _mask_numbers(line), lambda m: F.when(m.rlike(r"\p{L}"), m).otherwise(line)
        )
        return F.when(F.col("verbatim"), line).otherwise(masked)

    return texts.let(F.array_join(_tokenize(F.col("line")), " "), apply_mask)


def _infer_templates(
    shapes: DataFrame,
    min_documents: int,
    depth: int,
    similarity: float,
    workspace: Workspace,
) -> DataFrame:
    """Infer a ``template`` for each normalized line (``shape``) with enough fixed tokens.

    A token's support is the number of documents containing it at the same position in the leaf.
    The reference support is the lowest among the tokens required to stay fixed. Tokens with less
    than half that support become wildcards.
    """
    tokens = F.split("shape", " ")
    exploded = shapes.select("*", F.posexplode(tokens).alias("place", "token"))
    fields = exploded.withColumn("field", F.xxhash64("leaf", "place", "token"))
    field_support = fields.groupBy("field").agg(F.sum("n_documents").alias("support"))
    sorted_support = F.sort_array(
        F.collect_list(F.struct("support", "place")), asc=False
    )
    shape_support = (
        fields.join(
            workspace.store(field_support.filter(F.col("support") >= min_documents)),
            "field",
        )
        .groupBy("shape_id")
        .agg(sorted_support.alias("evidence"))
    )
    min_fixed = F.greatest(
        F.ceil(F.size(tokens) * similarity - 1e-9), F.lit(depth + 2)
    ).cast("int")

    def build_template(reference_support: Column) -> Column:
        fixed = F.filter(
            "evidence", lambda field: 2 * field.support >= reference_support
        ).place
        positions = F.sequence(F.lit(0), F.size(tokens) - 1)
        flags = F.concat(
            _flag_positions(fixed, True),
            _flag_positions(F.array_except(positions, fixed), False),
        )
        template_tokens = F.zip_with(
            tokens,
            F.sort_array(flags),
            lambda token, flag: F.when(flag.fixed, token).otherwise(WILDCARD),
        )
        return F.array_join(template_tokens, " ")

    reference_support = F.get("evidence", min_fixed - 1).support
    eligible = shapes.join(shape_support, "shape_id").filter(
        F.size("evidence") >= min_fixed
    )
    return eligible.select(
        "shape", texts.let(reference_support, build_template).alias("template")
    )


def _flag_positions(positions: Column, is_fixed: bool) -> Column:
    return F.transform(
        positions, lambda p: F.struct(p.alias("place"), F.lit(is_fixed).alias("fixed"))
    )


def _filter_recurring(lines: DataFrame, min_documents: int) -> DataFrame:
    template_counts = lines.groupBy("digest", "verbatim").agg(
        F.min("template").alias("template"),
        F.count_distinct("doc.text_hash").alias("n_documents"),
        F.min("doc.doc_id").alias("first_id"),
    )
    return template_counts.filter(F.col("n_documents") >= _enough(min_documents))


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(F.sort_array(keep_indices), lambda i: F.get(lines, i)), "\n"
        )

    return texts.let(F.split("text", "\n"), join_remaining_lines)
