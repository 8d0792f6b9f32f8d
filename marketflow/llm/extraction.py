"""Main-text extraction using per-host voting on DOM paths.

On a single page, a long comment thread or sidebar can outscore a short article. Pages on a site share
templates, though, so the container that scores highest on most of them applies to the rest too. Each page
votes for the path of its top-scoring container, votes are aggregated per host, and a second pass extracts
each page using its host's winning path. Voting shuffles hosts and paths rather than page content.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.expressions import evaluate_once
from marketflow.llm.documents import sanitize_text, unique_column_name
from marketflow.llm.html_pages import Page
from marketflow.operators.joins import join_lookup
from marketflow.workspace import store

MIN_VOTES = 2
MIN_SHARE = 0.1

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def winning_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """For each ``host``, return the ``paths`` with at least ``min_votes`` votes and ``min_share`` of its total.

    A host with several templates can have several paths, up to ``1 / min_share``. Pages without a host
    or without prose do not vote, and duplicate pages within a host count once. Paths are sorted by
    descending vote count, with ties broken alphabetically.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1.")

    @F.arrow_udf("string")
    def best_path_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [Page(html.as_py()).best_path() for html in html_batch], pa.string()
        )

    page_paths = pages.select(
        extract_host("url").alias("host"),
        F.xxhash64("html").alias("page"),
        evaluate_once(best_path_udf(sanitize_text("html"))).alias("path"),
    )
    votes = store(
        page_paths.dropna()
        .groupBy("host", "path")
        .agg(F.count_distinct("page").alias("votes")),
        "path-votes",
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    vote_threshold = F.greatest(F.lit(min_votes), min_share * F.col("turnout"))
    qualifying_paths = join_lookup(votes, host_totals, "host").filter(
        F.col("votes") >= vote_threshold
    )
    ranked_paths = F.sort_array(
        F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path"))
    )
    return qualifying_paths.groupBy("host").agg(ranked_paths["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Add ``text`` to pages with ``url`` and ``html`` columns: the article's blocks in page order, one per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to single spaces.

    Null, empty or boilerplate-only HTML yields empty text, and long pages are not truncated. A page
    that has no host, or matches none of its host's ``winning_paths``, falls back to its own top-scoring
    container. Duplicate rows are preserved, other columns pass through, and empty input yields an
    empty result.
    """

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array, paths_batch: pa.Array) -> pa.Array:
        texts = (
            Page(html.as_py()).main_text(paths or ())
            for html, paths in zip(html_batch, paths_batch.to_pylist())
        )
        return pa.array(texts, pa.string())

    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    # Spark broadcasts the materialized paths if they are small, and otherwise splits partitions skewed by hot hosts.
    host_paths = store(
        winning_paths(pages, min_votes, min_share), "winning-paths"
    ).toDF(host_col, paths_col)
    pages_with_paths = pages.withColumn(host_col, extract_host("url")).join(
        host_paths, host_col, "left"
    )
    return pages_with_paths.withColumn(
        "text", main_text_udf(sanitize_text("html"), paths_col)
    ).drop(host_col, paths_col)
