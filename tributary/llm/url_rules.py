"""URL filters: allow and block rules, with decisions shared between aliases of a page.

A rule names a host and the start of a path. It fits the host and all its subdomains; of
several that fit, the longest wins, and ``allow`` wins between equally long ones. Pages that
no rule fits take the decision of their aliases: addresses tied by redirects, canonical
links, or the forms that sites redirect to one address (the ``www.`` and ``m.`` hosts, a
closing slash, tracking parameters). Targets of links and redirects are judged by the rules
too, whether or not they are pages of the table. An allowed alias outweighs blocked ones, and a page
without any decided alias is allowed.

A null url or one without ``://`` has an empty host and path, fits no rule and is allowed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.session import checkpointed

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Query parameters that say where a visitor came from, not which page is meant.
_TRACKING = r"(?<=[?&])(utm_[a-z]+|fbclid|gclid)=[^&]*&?"
# The value of an attribute: in double quotes, in single quotes, or up to a space.
_VALUE = r"""(?:"([^">]*)"|'([^'>]*)'|([^"'\s>]+))"""
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*""" + _VALUE
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*(?:['"]([^"'>]*)|()([^"'\s>]+))"""


def url_host(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def url_address(url: Column) -> Column:
    """Host, path and query: what the scheme and fragment don't change. Null without a host."""
    address = F.concat(url_host(url), url_path(url), F.coalesce(F.regexp_extract(url, _URL, 3), F.lit("")))
    return F.when(url_host(url) != "", address)


def canonical_address(address: Column) -> Column:
    """The address that a site's usual redirects lead to."""
    bare = F.regexp_replace(address, r"^(www|m)\.(?=[^/?]*\.)", "")
    untracked = F.regexp_replace(F.regexp_replace(bare, _TRACKING, ""), r"[?&]+$", "")
    return F.regexp_replace(untracked, r"/(?=$|\?)", "")


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments carried out."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(walked, "/")).otherwise(path)


def resolved_url(base: Column, link: Column) -> Column:
    """The url that a link on the page ``base`` leads to."""
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(url_path(base), r"[^/]*$", "")
    url = (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
           .when(link.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), link))
           .when(link.startswith("/"), F.concat(site, link))
           .when(link.startswith("?"), F.concat(site, url_path(base), link))
           .when(link.startswith("#"), base)
           .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))
    return F.concat(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), _without_dots(url_path(url)),
                    F.regexp_extract(url, r"(?s)^[^?#]*(.*)$", 1))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``url`` of each page and ``target``: its canonical link and its immediate redirect."""
    shown = F.when(F.contains(F.col(html), F.lit("<!--")), F.regexp_replace(html, r"(?s)<!--.*?-->", "")).otherwise(F.col(html))

    def link(pattern: str) -> Column:
        value = F.concat(*[F.regexp_extract(shown, pattern, group) for group in (1, 2, 3)])
        return F.trim(F.regexp_replace(value, "(?i)&amp;|&#38;|&#x26;", "&"))

    links = F.array(link(_CANONICAL), link(_REFRESH))
    found = pages.select(F.col(url).alias("url"), F.explode(links).alias("link")).where("link <> ''")
    return found.select("url", resolved_url(F.col("url"), F.col("link")).alias("target")).where(url_host(F.col("target")) != "")


def alias_edges(pages: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """Edges between the addresses of one page: from each page and link target to its redirect
    form, and from pages to the targets that they declare."""
    target = url_address(F.col("target"))
    tied = links.select(F.explode(F.array(F.struct(url_address(F.col("url")).alias("a"), target.alias("b")),
                                          F.struct(target.alias("a"), canonical_address(target).alias("b")))).alias("edge"))
    address = url_address(F.col(url))
    return pages.select(address.alias("a"), canonical_address(address).alias("b")).union(tied.select("edge.*")).where("a <> b")


def judge_by_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """One row per distinct url: ``url``, ``rule`` and ``action``, null if no rule fits.

    Rules are matched by an equality join on every ending of the host, so a long rule list
    is joined like any other table."""
    urls = pages.select(F.col(url).alias("url")).distinct()
    labels = F.split(url_host(F.col("url")), r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = rules.select(F.col("host").alias("ending"), F.col("path").alias("start"), F.col("action").alias("named"))
    fitting = (urls.select("url", url_path(F.col("url")).alias("path"), F.explode(endings).alias("ending"))
               .join(listed, "ending").where(F.startswith("path", "start")))
    rule = F.concat("ending", "start")
    best = fitting.groupBy("url").agg(
        F.max(F.struct(F.length(rule).alias("length"), (F.col("named") == "allow").alias("allowed"),
                       rule.alias("rule"), F.col("named").alias("action"))).alias("best"))
    return best.select("url", "best.rule", "best.action")


def judge_pages(pages: DataFrame, rules: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without its ``html``, with a struct column ``judged``: ``rule`` and ``verdict``."""
    links = checkpointed(declared_links(pages, url, html))
    urls = pages.select(F.col(url).alias("url")).union(links.select("target"))
    by_rule = checkpointed(judge_by_rules(urls, rules))
    aliases = connected_components(alias_edges(pages, links, url))
    addresses = by_rule.select(url_address(F.col("url")).alias("node"), "action")
    decided = (addresses.join(aliases, "node").groupBy("component")
               .agg(F.min("action").alias("shared")))  # "allow" sorts before "block"
    shared = aliases.join(decided, "component").select(F.col("node").alias("shared_address"), "shared")
    own = by_rule.select(F.col("url").alias("judged_url"), "rule", "action")
    rows = pages.select(F.struct(*[F.col(f"`{name}`") for name in pages.columns if name != html]).alias("page"), F.col(url).alias("page_url"))
    joined = (rows.join(own, F.col("page_url") == F.col("judged_url"), "left")
              .join(shared, url_address(F.col("page_url")) == F.col("shared_address"), "left"))
    verdict = F.coalesce("action", "shared", F.lit("allow"))
    return joined.select("page.*", F.struct("rule", verdict.alias("verdict")).alias("judged"))
