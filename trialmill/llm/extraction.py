"""Main-text extraction by consensus on each host's container paths.

Pages on the same host share templates. Each page votes for the tag-and-class path of its
highest-scoring container, and Spark counts the votes per host. Text is then extracted using the
consensus paths, which corrects pages whose sidebar outscores their article. Voting shuffles only
path hashes, after map-side aggregation.
"""

from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    sort_array,
    struct,
    xxhash64,
)

from trialmill.llm.page_layout import Element, Page
from trialmill.llm.urls import extract_host
from trialmill.operators.joins import lookup_join, prepare_lookup_join
from trialmill.storage.scratch import materialize, materialize_with_size


def select_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.4
) -> DataFrame:
    """Return one row per ``host`` and consensus ``path``, with the path's ``priority``.

    A path needs at least ``min_votes`` votes, from at least ``min_share`` of the pages containing
    it, so each of a host's templates can have its own consensus path. Exact paths rank above
    digit-stripped paths, then by descending reliability. Pages without a host do not vote;
    duplicate rows vote each time.
    """
    with_host = pages.select(extract_host(pages["url"]).alias("host"), "html").filter(
        col("host") != ""
    )
    path, votes = col("path"), col("votes")
    reliability = (votes / (col("pages") + 1)).alias("reliability")
    priority = struct((path > 0).alias("is_exact"), reliability, path)
    return (
        _with_path_votes(with_host)
        .groupBy("host", "path")
        .agg(
            count_if(array_contains("best", path)).alias("votes"),
            count("*").alias("pages"),
        )
        .filter((votes >= min_votes) & (votes >= min_share * col("pages")))
        .select("host", "path", priority.alias("priority"))
    )


def extract(
    pages: DataFrame, consensus: DataFrame | None = None, list_size: int = 64
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, extracted from the full ``html``.

    The text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts and comments.
    It has one line per block, with character references decoded and whitespace collapsed.
    ``consensus`` defaults to ``select_consensus_paths(pages)``. A page with no host, or none of its
    host's paths, falls back to its highest-scoring container, taking the first on ties. Null HTML
    and pages without an article yield an empty string. Each input row, including duplicates,
    produces one output row. Other columns are ignored.

    A host's consensus paths are joined to its pages as one array. If it has more than ``list_size``
    paths, each page is instead joined to its own best matching path, with the same result.
    """

    @arrow_udf("string")
    def extract_articles(htmls: pa.Array, path_lists: pa.Array) -> pa.Array:
        pairs = zip(map(_decode_html, htmls), path_lists.to_pylist())
        return pa.array(
            [extract_main_text(html, paths or []) for html, paths in pairs], pa.string()
        )

    with_host = pages.select(
        "page_id", "url", "html", extract_host(pages["url"]).alias("host")
    )
    with_paths = _with_paths(
        with_host,
        select_consensus_paths(pages) if consensus is None else consensus,
        list_size,
    )
    return with_paths.select(
        "page_id", "url", extract_articles("html", "paths").alias("text")
    )


def extract_main_text(html: str | None, consensus_paths: list[int]) -> str:
    """Extract text from the first matching consensus path, or the highest-scoring container."""
    page = Page(html)
    for path in consensus_paths:
        if matches := [
            container for container in page.containers if path in container.paths
        ]:
            return page.text_of(_best_container(matches))
    return page.text_of(_best_container(page.containers))


def _with_paths(pages: DataFrame, consensus: DataFrame, list_size: int) -> DataFrame:
    """Add each page's candidate consensus ``paths``, in priority order."""
    consensus = materialize(consensus)
    path_counts = consensus.groupBy("host").count()
    oversized_hosts, size = materialize_with_size(
        path_counts.filter(col("count") > list_size)
    )
    if not size:
        return _join_host_paths(pages, consensus)

    def filter_by_host(df: DataFrame, how: str) -> DataFrame:
        return prepare_lookup_join(df, ["host"], size, how)(oversized_hosts)

    regular = _join_host_paths(
        filter_by_host(pages, "anti"), filter_by_host(consensus, "anti")
    )
    return regular.unionByName(
        _join_best_page_path(
            filter_by_host(pages, "semi"), filter_by_host(consensus, "semi")
        )
    )


def _join_host_paths(pages: DataFrame, consensus: DataFrame) -> DataFrame:
    ranked_paths = sort_array(collect_list("priority"), asc=False)["path"]
    return lookup_join(
        pages,
        consensus.groupBy("host").agg(ranked_paths.alias("paths")),
        ["host"],
        "left",
    )


def _join_best_page_path(pages: DataFrame, consensus: DataFrame) -> DataFrame:
    pages = pages.withColumn("html_hash", xxhash64("html"))
    page_keys = ["host", "html_hash"]
    page_paths = materialize(
        _with_path_votes(pages.select(*page_keys, "html")).drop("best").distinct()
    )
    top_path = array(F.max("priority")["path"]).alias("paths")
    best_paths = (
        lookup_join(page_paths, consensus, ["host", "path"])
        .groupBy(*page_keys)
        .agg(top_path)
    )
    return lookup_join(pages, best_paths, page_keys, "left").drop("html_hash")


def _with_path_votes(pages: DataFrame) -> DataFrame:
    """Explode ``html`` into one row per ``path``, with the paths the page votes for in ``best``."""

    @arrow_udf("best array<long>, paths array<long>")
    def compute_votes(htmls: pa.Array) -> pa.Array:
        vote_type = pa.struct(dict.fromkeys(["best", "paths"], pa.list_(pa.int64())))
        return pa.array(
            [_compute_page_vote(Page(_decode_html(html))) for html in htmls], vote_type
        )

    other_cols = pages.drop("html").columns
    votes = pages.select(*other_cols, compute_votes("html").alias("ballot"))
    return votes.select(
        *other_cols, "ballot.best", explode_outer("ballot.paths").alias("path")
    )


def _compute_page_vote(page: Page) -> tuple[list[int], list[int]]:
    """Return the page's vote and its paths. The latter omit the body, which every template has."""
    best = _best_container(page.containers)
    paths = {
        path
        for container in page.containers
        if container.parent
        for path in container.paths
    }
    return list(best.paths) if best.score else [], sorted(paths)


def _best_container(containers: list[Element]) -> Element:
    return max(containers, key=attrgetter("score"))


def _decode_html(html: pa.Scalar) -> str:
    return str(html.as_buffer() or b"", "utf-8", "replace")
