"""Fetch review feeds using token-based pagination.

Each task follows a feed's next-page tokens for several pages, which avoids one Spark job per page.
The next page to fetch is then derived from the stored pages, and this repeats until every feed is
complete. A feed's page budget grows with the number of pages already fetched, up to a full slice.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from placemill import provider
from placemill.functions.html import make_page_parser
from placemill.operators.chains import MAX_WALKED_NODES, follow_chains
from placemill.plans.pages.feed import PAGING_LAYOUT
from placemill.services.calls import RequestPolicy
from placemill.sources.scratch import materialize

# Initial page budget per feed. With many feeds, a few slices' worth of pages is split among them
# instead, because most feeds are short and unused budget leaves slices underfilled.
PAGES_PER_ROUND = 100
_SHARED_SLICES = 4
_MIN_PAGE_BUDGET = 3

# An unfinished feed's budget grows to this multiple of the pages fetched so far.
_PAGE_BUDGET_GROWTH_FACTOR = 8

# Default maximum attempts per page. The provider often rejects feed requests.
MAX_FEED_ATTEMPTS = 10


def build_feed_url(
    feature_id: Column | str, lang: Column | str, sort_by: str
) -> Column:
    """Build the first-page URL, which also identifies the feed. Later pages append their token."""
    sort_order = lit(provider.FEED_SORT_ORDERS[sort_by])
    url = format_string(provider.REVIEW_FEED_URL, lang, feature_id, sort_order)
    return when(isnotnull(feature_id), url)


def paging_policy() -> RequestPolicy:
    """Return a policy that retries a page until it has a review count, then follows its token."""
    parse_page = make_page_parser(PAGING_LAYOUT)
    page_size = provider.REVIEWS_PER_PAGE
    cache = {}

    def parse_pagination(
        status: int | None, body: str | None
    ) -> tuple[int | None, str | None]:
        text = body if status == 200 and body else ""
        if text not in cache:
            page = parse_page(text)
            count_match = re.fullmatch(r"\s*([+-]?[0-9]{1,18})\s*", page["count"] or "")
            cache.clear()
            cache[text] = count_match and int(count_match[1]), page["token"]
        return cache[text]

    def get_next_request(
        request: dict, status: int | None, body: str | None
    ) -> dict | None:
        count, token = parse_pagination(status, body)
        # Reuse one set across pages; copying it for each page would take quadratic time.
        seen = (
            request["known"]
            if isinstance(request["known"], set)
            else set(request["known"])
        )
        seen.add(request["page_key"])
        is_last = (
            not token or token in seen or (count is not None and count < page_size)
        )
        if is_last or request["n_left"] <= 1:
            return None
        next_page = {"page_key": token, "url": request["feed"] + token}
        return request | next_page | {"known": seen, "n_left": request["n_left"] - 1}

    def is_count_missing(status: int | None, body: str | None) -> bool:
        return parse_pagination(status, body)[0] is None

    return RequestPolicy(
        is_count_missing, get_next_request, MAX_FEED_ATTEMPTS, chain_length="n_left"
    )


def paginate_feeds(
    feeds: DataFrame,
    links: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    slice_rows: int,
) -> None:
    """Paginate each ``feed`` to its last page, or up to ``n_pages`` if that is not null.

    ``links`` holds the ``feed``, ``page_key`` and ``next`` token of each page that needs no retry.
    ``fetch`` sends requests using ``paging_policy``, stores the responses and returns their links.
    Each request chain is capped at ``slice_rows`` pages, the limit for a single commit.
    """
    columns = feeds.columns
    feeds = materialize(
        feeds.withColumn("known", array().cast("array<string>")), "feeds"
    )
    edges = _to_weighted_edges(links)
    n_feeds = feeds.count()
    while n_feeds:
        frontier = _get_crawl_frontier(
            feeds, materialize(edges, "feed-links"), slice_rows
        )
        frontier = materialize(frontier, "open-ends")
        if not (n_feeds := frontier.count()):
            return
        requests = frontier.select(
            *columns, "page_key", "known", _page_budget(n_feeds, slice_rows)
        )
        new_links = fetch(requests.withColumn("url", concat("feed", "page_key")))
        # Collapse the visited pages into one edge so that later rounds don't traverse them again.
        collapsed = frontier.select("feed", lit(""), "page_key", "n_done").filter(
            "n_done > 0"
        )
        edges = (
            _to_weighted_edges(new_links)
            .union(collapsed)
            .union(frontier.select("feed", inline("ahead")))
        )
        feeds = frontier.select(*columns, "known")


def _to_weighted_edges(links: DataFrame) -> DataFrame:
    """Convert page links to edges, where ``weight`` is the number of pages an edge represents."""
    return links.toDF("chain", "node", "next").withColumn("weight", lit(1).cast("long"))


def _page_budget(n_feeds: int, slice_rows: int) -> Column:
    """Return ``n_left``, the maximum number of pages to fetch for a feed before committing."""
    base_budget = min(
        max(_SHARED_SLICES * slice_rows // n_feeds, _MIN_PAGE_BUDGET), PAGES_PER_ROUND
    )
    budget_sql = f"greatest({base_budget}, {_PAGE_BUDGET_GROWTH_FACTOR} * n_done)"
    return expr(f"least(n_pages - n_done, {budget_sql}, {slice_rows}) AS n_left")


def _get_crawl_frontier(
    feeds: DataFrame, steps: DataFrame, slice_rows: int
) -> DataFrame:
    """Return the next page to request for each unfinished feed, after its first ``n_done`` pages.

    ``known`` holds the tokens of the feed's stored pages, and ``ahead`` its unreached edges.
    """
    reached = follow_chains(steps, "", max_walked=MAX_WALKED_NODES + slice_rows)
    unreached_edge = when(isnull("position"), struct("node", "next", "weight"))
    progress = (
        steps.join(reached, ["chain", "node"], "left")
        .groupBy(col("chain").alias("feed"))
        .agg(
            F.max(col("offset") + col("weight")).alias("n_reached"),
            max_by("next", "position").alias("next"),
            collect_list("node").alias("nodes"),
            collect_list(unreached_edge).alias("ahead"),
        )
    )
    candidates = feeds.join(progress, "feed", "left").selectExpr(
        *feeds.drop("known").columns,
        "zeroifnull(n_reached) AS n_done",
        "nvl2(n_reached, next, '') AS page_key",
        "array_union(known, coalesce(nodes, array())) AS known",
        "ahead",
    )
    has_next_page = "page_key IS NOT NULL AND NOT array_contains(known, page_key)"
    return candidates.filter(has_next_page).filter(
        "n_pages IS NULL OR n_done < n_pages"
    )
