"""Allow and block rules for page urls, carried over to other addresses of the same page.

A rule names a host and the start of a path; it fits that host and its subdomains, and the longest
rule that fits decides. A page that no rule fits takes over a block from its aliases: urls joined to
it, directly or through others, by redirects or canonical links. Rules always win over aliases, so
an allowed url stays allowed and passes no block on.

Everything is column functions and joins; the aliases' groups are connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.llm.components import connected_components
from elrwatch.llm.text import table, walk

# (host, start of the path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""

ENTITY = "&(?:#[xX][0-9A-Fa-f]{1,6}|#[0-9]{1,7}|amp|lt|gt|quot|apos);"
NAMED = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, else null."""
    decision = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        own = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        decision = F.when(fits, own).otherwise(decision)
    return decision


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken; none leads above the site."""

    def step(up: Column, name: Column) -> tuple[Column, Column]:
        rises = name == ".."
        stays = F.when((name != ".") & ~rises & (up == 0), name)
        return F.when(rises, up + 1).when(name == ".", up).otherwise(F.greatest(up - 1, F.lit(0))), stays

    # A last step leads to a folder. From the end, each ".." drops the next name that is left.
    names = F.split(F.regexp_replace(path, r"(?s)^/|(?<=/\.\.?)\z", "/"), "/", -1)
    names = F.reverse(F.slice(names, F.lit(2), F.size(names)))
    taken = F.concat(F.lit("/"), F.array_join(F.reverse(walk(names, "string", step)), "/"))
    return F.when(path.rlike(r"/\.\.?(?:/|\z)"), taken).otherwise(path)


def query_of(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)


def address(url: Column) -> Column:
    """Host, path and query: urls that differ in scheme or fragment lead to the same page."""
    return F.when(url.contains("://"), F.concat(host_of(url), without_dots(path_of(url)), query_of(url)))


def unescaped(text: Column) -> Column:
    """``text`` with numeric entities and those of HTML's own characters decoded."""

    def character(entity: Column) -> Column:
        base = lambda radix: F.conv(F.regexp_extract(entity, "[0-9A-Fa-f]+", 0), radix, 10).cast("int")
        code = F.when(entity.rlike("^&#[xX]"), base(16)).otherwise(base(10))
        known = F.lit(None).cast("string")
        for name, value in NAMED.items():
            known = F.when(entity == name, value).otherwise(known)
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        decoded = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when(entity.startswith("&#"), F.when(valid, decoded).otherwise("\ufffd")).otherwise(known)

    pieces = F.zip_with(
        F.split(text, ENTITY, -1),
        F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)),
        lambda gap, entity: F.concat(gap, F.coalesce(character(entity), F.lit(""))),
    )
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of every canonical link and refresh redirect in ``html``.

    Entities are decoded, and a target without a host is completed from the page's own url.
    """
    targets = F.concat(*[F.regexp_extract_all("html", F.lit(kind), F.lit(1)) for kind in (CANONICAL, REFRESH)])
    found = (
        pages.where(F.col("html").rlike("(?i)canonical|http-equiv"))
        .select("url", F.explode(targets).alias("target"))
        .select("url", unescaped(F.col("target")).alias("target"))
        .where("target <> '' AND NOT startswith(target, '#')")
    )
    target, site = F.col("target"), F.concat(F.lit("http://"), host_of(F.col("url")))
    folder = F.regexp_extract(path_of(F.col("url")), "(?s)^(.*/)", 1)
    return found.select(
        "url",
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path_of(F.col("url")), target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
        .alias("target"),
    )


def blocked_addresses(links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``address`` of every url (columns url, target) joined by links to one that a rule blocks."""
    edges = links.select(address(F.col("url")).alias("url"), address(F.col("target")).alias("target"))
    members = connected_components(edges)
    full = F.concat(F.lit("://"), F.col("node"))
    verdict = matching_rule(host_of(full), path_of(full), rules)["verdict"]
    blocked = members.where(verdict == "block").select("component").distinct()
    return members.join(blocked, "component").select(F.col("node").alias("address"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` of every page.

    A page with neither a rule nor a blocked alias is allowed, one with a null url too. Every row
    of ``pages`` (columns page_id, url) comes back, repeated ones too. Rules that fit the same url
    and are equally long: the last in ``rules`` decides.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    decided = parts.withColumn("decision", matching_rule(F.col("host"), F.col("path"), rules))
    aliases = blocked_addresses(links, rules).withColumn("alias", F.lit("block"))
    # Only urls that need an alias take part in the join.
    open_ = F.col("decision").isNull() & F.col("url").contains("://")
    joined = decided.where(open_).withColumn("address", address(F.col("url"))).join(aliases, "address", "left")
    rest = decided.where(~F.coalesce(open_, F.lit(False))).withColumn("alias", F.lit(None).cast("string"))
    return (
        joined.drop("address")
        .unionByName(rest)
        .select(
            "page_id",
            "host",
            "path",
            F.col("decision.rule").alias("rule"),
            F.coalesce("decision.verdict", "alias", F.lit("allow")).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict of every page's url."""
    pages = table(spark, root, "pages")
    return judge_urls(pages, page_links(pages), RULES)
