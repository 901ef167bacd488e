"""Main-content extraction for web pages, using per-host voting on DOM paths.

Pages on the same host share a few templates. Each page scores its containers and votes for the
path of the best one. The top-voted paths are then applied to all pages on that host, which
corrects pages where a long notice outscored a short article.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from watchtally.llm.markup import Page
from watchtally.llm.tasks import map_arrow_columns
from watchtally.operators.skew import join_lookup
from watchtally.sources.scratch import materialise

MIN_VOTES = 2
MIN_SHARE = 0.2


def select_content_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the ``paths`` per ``host`` with at least ``min_votes`` and ``min_share`` of its votes.

    Paths are sorted by descending vote count, then lexicographically. Votes are deduplicated by
    extracted text, so neither duplicate rows nor text repeated on every page can decide the result.
    """

    def compute_votes(html_batch: pa.Array) -> list[pa.Array]:
        paths, digests = [], []
        for page in map(Page, html_batch.to_pylist()):
            best = page.best()
            paths.append(None if best is None else page.path(best))
            digests.append(
                None if best is None else xxh3_128_digest(page.text(best).encode())
            )
        return [pa.array(paths, pa.string()), pa.array(digests, pa.binary())]

    pages_with_host = pages.select(_extract_host(), "html").filter("host != ''")
    page_votes = map_arrow_columns(
        pages_with_host, ["html"], compute_votes, "path string, digest binary"
    ).dropna()
    vote_counts = page_votes.groupBy("host", "path").agg(
        F.count_distinct("digest").alias("votes")
    )
    vote_counts = materialise(vote_counts, "votes")
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("total"))
    selected_paths = join_lookup(
        vote_counts.filter(F.col("votes") >= min_votes), host_totals, ["host"]
    ).filter(F.col("votes") >= min_share * F.col("total"))
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))
    return selected_paths.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_articles(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and the ``path`` it was extracted from.

    Each page uses the first of its host's ``content_paths`` that yields text. By default, the
    paths are selected from ``pages`` itself. Pages with no matching path or no host fall back to
    their own best container. An article split across several containers on the path is
    concatenated; see ``Page.parts``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null pages, empty pages and pages without an article produce empty text and a
    null path. Pages are never truncated, and duplicate rows get the same result.
    """

    def extract_batch(html_batch: pa.Array, paths: pa.Array) -> list[pa.Array]:
        articles = map(_extract, map(Page, html_batch.to_pylist()), paths.to_pylist())
        return [pa.array(values, pa.string()) for values in zip(*articles, strict=True)]

    # Materialise the paths so Spark knows their size when deciding whether to broadcast them.
    if content_paths is None:
        content_paths = materialise(select_content_paths(pages), "paths")
    pages_with_paths = pages.select("page_id", "url", "html", _extract_host()).join(
        content_paths, "host", "left"
    )
    return map_arrow_columns(
        pages_with_paths.drop("host"),
        ["html", "paths"],
        extract_batch,
        "text string, path string",
    )


def _extract(page: Page, paths: list[str] | None) -> tuple[str, str | None]:
    for path in [*(paths or ()), None]:
        if (best := page.best(path)) is not None:
            return "\n".join(filter(None, map(page.text, page.parts(best)))), page.path(
                best
            )
    return "", None


def _extract_host() -> Column:
    """Return the URL's lowercase host without ``www.``, or an empty string if it has none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), pattern, 1).alias(
        "host"
    )
