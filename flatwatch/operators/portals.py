"""What the jobs know about each property portal: one record per portal.

A new portal is a new record here.  The list is small and fixed, so rules on
columns compile into CASE expressions instead of a join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PortalRule:
    """Crawl rules, links and page layout of one portal.

    Elements of a detail page are named by tag or ``.class``, from the outside
    in (``section p``); ``every p`` takes all of a tag and ``tables`` the lines
    of all tables.  A portal without ``title`` has no detail pages to read.
    """

    portal: str
    domain: str
    first_page: int
    page_token: str
    earliest_stop: int  # a crawl may stop from this page on
    counts_repeats: bool  # whether a link repeated on a page counts each time
    is_listing: Callable[[Column], Column]
    title: tuple[str, ...] = ()
    parts: tuple[str, ...] = ()
    title_end: str = ""
    last_page: int | None = None  # a crawl stops here in any case
    stops_without_links: bool = False
    drops_query: bool = False


DOMEO_LISTING = "https://domeo.example/byty/detail/"

PORTALS = [
    PortalRule("krovy", "krovy-reality.example", 0, "strana=", 5, False,
               lambda href: href.startswith("https://www.krovy-reality.example/nabidka/"),
               title=("h2",), parts=(".price-big", "every p", "tables")),
    PortalRule("bytnik", "bytnik.example", 1, "page=", 10, True,
               lambda href: href.contains("bytnik.example/nemovitosti-byty/"),
               title=("h1",), parts=(".summary strong", ".description-main")),
    PortalRule("domeo", "domeo.example", 1, "page=", 6, False,
               lambda href: (href.startswith(DOMEO_LISTING) & (F.length(href) > len(DOMEO_LISTING))
                             & ~href.contains("query")),
               title=("h1",), parts=(".price-header", "section p"), stops_without_links=True, drops_query=True),
    PortalRule("realitka", "realitka.example", 0, "page=", 10, True,
               lambda href: href.contains("realitka.example/detail/prodej/byt/"),
               title=("h1",), parts=(".detail-info", ".detail-price", ".detail-desc", ".detail-params")),
    PortalRule("mapabytu", "mapabytu.example", 0, "strana=", 10, True,
               lambda href: href.contains("mapabytu.example/detail/prodej/byt") & (F.length(href) < 256)),
    PortalRule("dum_a_byt", "dumabyt.example", 1, "page=", 3, True,
               lambda href: href.contains("dumabyt.example/nemovitost/"),
               title=(".address", ".type"), parts=(".price", ".information", ".summary"), title_end=" ",
               last_page=6, stops_without_links=True),
]


def by_portal(portal: Column, value: Callable[[PortalRule], Column], rules: list[PortalRule] = PORTALS) -> Column:
    """The value made from a row's portal record; NULL for an unknown portal."""
    return F.coalesce(*[F.when(portal == r.portal, value(r)) for r in rules])


def rule_value(portal: Column, attr: str, rules: list[PortalRule] = PORTALS) -> Column:
    return by_portal(portal, lambda r: F.lit(getattr(r, attr)), rules)


def portal_of(url: Column, rules: list[PortalRule] = PORTALS) -> Column:
    """The first portal whose domain is a case-sensitive substring of ``url``, else NULL."""
    return F.coalesce(*[F.when(url.contains(r.domain), F.lit(r.portal)) for r in rules])
