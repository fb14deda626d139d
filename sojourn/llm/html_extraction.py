"""Extract the main text of web pages using per-host voting on the content path.

Pages on a site share a layout, so the container that holds the article on most pages also holds it
on pages where another element has more text. Each page votes for the tag-and-class path of its
highest-scoring container, votes are aggregated per host, and a second pass extracts text from the
selected paths. Only counts are shuffled, and the number of selected paths per host is bounded.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm import urls
from sojourn.llm.frames import join_results
from sojourn.llm.html_outline import Outline
from sojourn.llm.workspace import Workspace, materialize
from sojourn.operators.joins import SALT_BUCKETS, skew_aware_left_join


def select_content_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return the content ``paths`` for each ``host``, sorted by descending vote count.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total. Numbers in
    classes and ids are replaced with wildcards. Pages without a host or without text do not vote.
    """

    @F.arrow_udf("path_id bigint, path string")
    def find_best_path(html_batch: pa.Array) -> pa.Array:
        best_containers = (_parse_outline(markup).best() for markup in html_batch)
        votes = [
            (c.path_id, c.path()) if c.score else (None, None) for c in best_containers
        ]
        return pa.array(votes, pa.struct({"path_id": pa.int64(), "path": pa.string()}))

    page_votes = pages.select(
        _host().alias("host"), find_best_path(_html_bytes()).alias("vote")
    )
    with Workspace(pages.sparkSession) as workspace:
        by_path = page_votes.groupBy("host", "vote.path_id", "vote.path")
        vote_counts = by_path.agg(F.count("*").alias("votes"))
        valid_counts = workspace.store(vote_counts).filter(
            "host != '' AND path_id IS NOT NULL"
        )
        host_totals = valid_counts.groupBy("host").agg(F.sum("votes").alias("total"))
        ranked_paths = F.sort_array(
            F.collect_list(F.struct("votes", "path", "path_id")), asc=False
        )
        return materialize(
            skew_aware_left_join(valid_counts, host_totals, ["host"])
            .filter(
                F.col("votes")
                >= F.greatest(F.lit(min_votes), F.col("total") * min_share)
            )
            .groupBy("host")
            .agg(ranked_paths.alias("paths"))
        )


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the main content of each page, given its ``url`` and ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed,
    character references are decoded and whitespace is collapsed. Text is taken from the first of
    the host's ``content_paths`` present in the page, falling back to the page's highest-scoring
    container. All containers matching the path are included regardless of length, except teasers
    (mostly link text). ``content_paths`` defaults to ``select_content_paths(pages)``. Null or
    empty HTML yields an empty string, and malformed HTML is parsed on a best-effort basis.
    """

    @F.arrow_udf("string")
    def extract_text(html_batch: pa.Array, path_ids: pa.Array) -> pa.Array:
        texts = (
            _select_main_text(_parse_outline(m), p or [])
            for m, p in zip(html_batch, path_ids.to_pylist())
        )
        return pa.array(texts, pa.string())

    def build_columns(result: Column) -> dict[str, Column]:
        return {"text": extract_text(_html_bytes(), result.paths.path_id)}

    content_paths = (
        select_content_paths(pages) if content_paths is None else content_paths
    )
    return join_results(
        pages, _host(), content_paths, build_columns, salts=SALT_BUCKETS
    )


def _select_main_text(outline: Outline, path_ids: list[int]) -> str:
    for path_id in path_ids:
        if matches := [node for node in outline.containers if node.path_id == path_id]:
            best = max(matches, key=lambda node: node.score)
            return outline.text(
                [node for node in matches if node is best or not node.is_teaser()]
            )
    best = outline.best()
    return outline.text([best]) if best.score else ""


def _parse_outline(markup: pa.BinaryScalar) -> Outline:
    return Outline(markup.as_py().decode(errors="replace"))


def _html_bytes() -> Column:
    return F.coalesce("html", F.lit("")).cast("binary")


def _host() -> Column:
    return urls.host(F.col("url"))
