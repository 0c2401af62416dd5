"""URL filter: host and path rules, with block decisions carried to aliases of a page.

Pages that redirect to one another or name the same canonical address are the
same place under several names.  A rule decides the pages that it fits; a page
without a rule takes the decision of its aliases.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import link_components


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Tags that name another address of the page, and the attribute text that leads up to it.
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'>\s]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'>\s]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in small letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """The path after the host, up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, as a struct; null if none does."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def resolve(target: Column, url: Column) -> Column:
    """The absolute address of a link found on the page at ``url``.

    Null for a null or empty target, a mere fragment, a scheme without ``//`` such as
    ``mailto:``, and a relative target on a page without an address of its own.
    """
    to = F.replace(target, F.lit("&amp;"), F.lit("&"))
    root = F.nullif(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.lit(""))
    page = F.concat(root, url_path(url))
    folder = F.concat(root, F.regexp_replace(url_path(url), "[^/]*$", ""))
    folder = F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/")))
    return (
        F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to)
        .when((to == "") | to.startswith("#") | to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(to.startswith("//"), F.concat(F.regexp_extract(url, "(?s)^(.*?:)//", 1), to))
        .when(to.startswith("/"), F.concat(root, to))
        .when(to.startswith("?"), F.concat(page, to))
        .otherwise(F.concat(folder, to))
    )


def plain_path(path: Column) -> Column:
    """A path with ``.`` and ``..`` followed."""
    steps = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"),
        lambda way, x: F.when(x == "..", F.slice(way, 1, F.greatest(F.size(way) - 1, F.lit(1)))).when(x == ".", way).otherwise(F.array_append(way, x)),
    )
    return F.when(path.contains("/."), F.array_join(steps, "/")).otherwise(path)


def place(url: Column) -> Column:
    """One name for the addresses of one page: host, path and query, without scheme and fragment; null where there is no ``://``."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(url_host(url), F.regexp_replace(plain_path(url_path(url)), "/+$", ""), query))


def alias_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """(from, to): every page's address with its canonical address and with the one that it redirects to, where it has them."""
    body, address = F.col(f"`{html}`"), F.col(f"`{url}`")
    targets = F.array(*[F.nullif(F.regexp_extract(body, tag, 1), F.lit("")) for tag in (_CANONICAL, _REFRESH)])
    found = pages.where(body.rlike("(?i)canonical|http-equiv")).select(address.alias("from"), F.explode(targets).alias("target"))
    return found.select("from", resolve(F.col("target"), F.col("from")).alias("to")).where("to IS NOT NULL")


def filter_urls(pages: DataFrame, key: str, url: str, html: str, rules: tuple[UrlRule, ...] = DEFAULT_RULES) -> DataFrame:
    """(key, host, path, rule, verdict) of every page.

    The longest rule that fits decides.  Without one, a page is allowed if a
    rule allows one of its aliases, else blocked if a rule blocks one, else
    allowed.  Aliases are the connected components of redirects and canonical
    links between places; a page without either has none.  A null address, or one without ``://``, has an empty
    host and path, no aliases, and is allowed.  Repeated rows get equal
    verdicts, and an empty table gives an empty result.
    """
    address = F.col(f"`{url}`")
    edges = alias_links(pages, url, html).withColumns({"a": place(F.col("from")), "b": place(F.col("to"))}).where("a != b")
    names = link_components(edges)

    # Addresses that pages only point to are judged by the rules too.
    ends = edges.select(F.explode(F.array("from", "to")).alias("u"))
    judged = ends.select(place(F.col("u")).alias("node"), fitting_rule(url_host(F.col("u")), plain_path(url_path(F.col("u"))), rules)["verdict"].alias("v")).distinct()
    decided = names.join(judged, "node").groupBy("component").agg(F.min("v").alias("carried"))
    carried = names.join(decided, "component").select(F.col("node").alias("spot"), "carried")

    own = pages.select(F.col(f"`{key}`").alias(key), url_host(address).alias("host"), url_path(address).alias("path"), place(address).alias("spot"))
    own = own.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    return own.join(carried, "spot", "left").select(
        key, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "carried", F.lit("allow")).alias("verdict")
    )
