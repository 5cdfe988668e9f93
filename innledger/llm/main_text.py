"""Main text extraction from web pages using per-host voting on the content path.

A single page's top-scoring container can be wrong, for example when comments outweigh a short
article. Pages on the same host share templates, so each page votes for the tag and class path of
its top-scoring container. A second pass then extracts the text at the selected paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, struct

from innledger.llm.documents import valid_text
from innledger.llm.html_page import Page
from innledger.llm.urls import url_host
from innledger.operators.joins import lookup
from innledger.sources.scratch import Scratch


def select_content_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return each ``host`` with the ``paths`` that meet the vote thresholds, most votes first.

    A host has at most ``1 / min_share`` paths, and ties are ordered by path. Pages without a host
    or without text do not vote. Duplicate pages each count as a vote.
    """

    @arrow_udf("string")
    def find_best_path(htmls: pa.Array) -> pa.Array:
        containers = (Page(html.as_py()).best_container() for html in htmls)
        return pa.array(
            [container and container.path() for container in containers], pa.string()
        )

    scratch = Scratch(pages.sparkSession, "host-paths")
    path = find_best_path(valid_text("html"))
    page_paths = pages.select(url_host("url").alias("host"), path.alias("path"))
    votes = scratch.save(
        page_paths.groupBy("host", "path").agg(count("*").alias("votes"))
    )
    votes = votes.where("host != '' AND path IS NOT NULL")
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    selected = lookup(
        votes.where(col("votes") >= min_votes), host_totals, "host", "path"
    ).where(col("votes") >= min_share * col("turnout"))
    sorted_paths = expr("sort_array(collect_list(struct(-votes, path))).path AS paths")
    return scratch.save(selected.groupBy("host").agg(sorted_paths))


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the article extracted from each page's full ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined with newlines; ``<br>`` also ends a block.

    ``host_paths`` defaults to :func:`select_content_paths` applied to ``pages``. A page that
    matches none of its host's paths, or has no ``url``, falls back to its own top-scoring
    container. Null or empty HTML yields empty text. All rows are kept, and any existing ``text``
    column is replaced.
    """

    @arrow_udf("string")
    def extract_text(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        texts = [
            Page(html.as_py()).main_text(p.as_py() or ())
            for html, p in zip(htmls, paths)
        ]
        return pa.array(texts, pa.string())

    content_paths = (
        select_content_paths(pages)
        if host_paths is None
        else host_paths.select("host", "paths")
    )
    rows = pages.select(struct("*").alias("page"), url_host("url").alias("host"))
    text = extract_text(valid_text("page.html"), "paths")
    extracted = lookup(
        rows, content_paths, "host", ["page.url", "page.html"]
    ).withColumn("text", text)
    page = col("page").withField("text", col("text"))
    return extracted.select(page.alias("page")).select("page.*")
