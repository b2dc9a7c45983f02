"""Allow and block rules for web pages, carried over to their aliases.

A rule names a host and a path prefix and fits that host and its subdomains; the longest
fitting rule decides. Pages that no rule fits take over a block from their aliases: URLs
joined by redirects and canonical links form connected components, and a block on any
URL of a component holds for all its other URLs, except those a rule allows by name.

Rules are configuration (a short list in the plan); links and components stay
distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.rows import boxed, field, read_table, unboxed
from comptoir.operators.graph import connected_components


class UrlRule(NamedTuple):
    """``verdict`` is ``allow`` or ``block``; ``host`` is lower case without a leading dot."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z
    lower-cased; empty for NULL and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, else NULL. Of two equally
    long rules for one place, the allowing one wins."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow"))
    choices = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ranked
    ]
    return F.coalesce(*choices) if choices else F.lit(None).cast("struct<rule:string,verdict:string>")


def page_links(pages: DataFrame, *, url: str = "url", html: str = "html") -> DataFrame:
    """``src, dst`` for every canonical link and every redirect (``http-equiv=refresh``)
    that a page declares with an absolute URL. Fragments are dropped from both ends."""
    tags = F.regexp_extract_all(field("row", html), F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    canonical = F.lower("tag").rlike(r"""\brel\s*=\s*["']?canonical\b""")
    refresh = F.lower("tag").rlike(r"""\bhttp-equiv\s*=\s*["']?refresh\b""")
    target = F.when(canonical, F.regexp_extract("tag", r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)).when(
        refresh, F.regexp_extract("tag", r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    )
    return (
        boxed(pages)
        .select(field("row", url).alias("src"), F.explode(tags).alias("tag"))
        .select(_node(F.col("src")).alias("src"), _node(target).alias("dst"))
        .filter(F.col("src").contains("://") & F.col("dst").contains("://") & (F.col("src") != F.col("dst")))
    )


def _node(url: Column) -> Column:
    return F.substring_index(url, "#", 1)


def judge_pages(
    pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule] = SITE_RULES, *, url: str = "url"
) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` (``host/path`` of the rule
    that decided, else NULL) and ``verdict`` (``allow`` or ``block``).

    ``links`` holds ``src, dst`` pairs of URLs that stand for the same page. A page that no
    rule fits is blocked if a rule blocks any URL linked with it, directly or through
    others, and allowed otherwise; so are pages with a NULL or malformed URL. Repeated
    pages and links change nothing, and either table may be empty."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(ends, links)
    judged = fitting_rule(url_host(F.col("id")), url_path(F.col("id")), rules)["verdict"]
    blocked = groups.filter(judged == "block").select("component").distinct()
    tainted = groups.join(blocked, "component", "left_semi").select(F.col("id").alias("alias"), F.lit(True).alias("tainted"))
    host, path = url_host(field("row", url)), url_path(field("row", url))
    own = boxed(pages).withColumns({"host": host, "path": path, "alias": _node(field("row", url))})
    own = own.withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    spread = own.join(tainted, "alias", "left")
    return unboxed(
        spread,
        pages.columns,
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("own.rule"),
            "verdict": F.coalesce(F.col("own.verdict"), F.when(F.col("tainted"), "block"), F.lit("allow")),
        },
    )


def page_verdicts(pages: DataFrame) -> DataFrame:
    """The verdict on every page of a table ``page_id, url, html``, using the links the
    pages themselves declare."""
    judged = judge_pages(pages.select("page_id", "url"), page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def site_page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the site rules and its aliases."""
    return page_verdicts(read_table(spark, data_dir, "pages", "page_id", "url", "html"))
