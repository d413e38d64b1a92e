"""Judging URLs by host and path rules, and by the pages they are aliases of.

URLs joined by redirects or canonical links show the same page. Blocking one
of them blocks the others; an explicit allow rule takes precedence, both for
the URL that it fits and for the aliases that no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millguard.llm.components import components
from millguard.llm.storage import keep

Rule = tuple[str, str, str]  # verdict, host, path prefix


def host_of(url: Column) -> Column:
    """From the first :// to the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and whose
    path starts ``path``, as a struct of rule and verdict; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def name_of(url: Column) -> Column:
    """What tells pages apart: the host, and all that follows it up to #; empty for null or malformed URLs."""
    return F.concat(host_of(url), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), F.lit("")))


def resolved(target: Column, page: Column) -> Column:
    """The URL that a link ``target`` means on the page with URL ``page``."""
    def of_page(pattern: str) -> Column:
        return F.regexp_extract(page, "(?s)" + pattern, 1)

    def step(done: Column, part: Column) -> Column:
        return F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(part == ".", done).otherwise(F.array_append(done, part))

    site, here = of_page(r"^(.*?://[^/?#]*)"), of_page(r"^.*?://[^/?#]*([^?#]*)")
    path = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    full = F.when(path.startswith("/"), path).otherwise(F.concat(F.regexp_replace(here, r"(?s)[^/]*$", ""), path))
    full = F.regexp_replace(F.regexp_replace(full, "^/", ""), r"(^|/)(\.\.?)$", "$1$2/")  # a folder, if it ends in dots
    plain = F.concat(F.lit("/"), F.array_join(F.aggregate(F.split(full, "/"), F.array().cast("array<string>"), step), "/"))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
        .when(target.startswith("//"), F.concat(of_page(r"^(.*?:)//"), target))
        .when(path == "", F.concat(site, here, target))
        .otherwise(F.concat(site, plain, F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """The canonical links and meta redirects in each page's HTML, as source and target."""
    tag = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
    redirect = r"""(?is)<meta\b(?=[^>]*http-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
    targets = F.concat(*(F.regexp_extract_all("html", F.lit(pattern), F.lit(1)) for pattern in (tag, redirect)))
    links = pages.where("url like '%://%'").select(F.col("url").alias("source"), F.explode(targets).alias("target"))
    return links.select("source", resolved(F.replace("target", F.lit("&amp;"), F.lit("&")), F.col("source")).alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict and inherited for every row of ``pages`` (page_id, url).

    ``links`` (source, target) holds redirects and canonical links between URLs,
    in any direction, with or without a row in ``pages``. A URL's own rule decides;
    else its aliases do: allow if a rule allows any of them, block if a rule
    blocks any, otherwise allow. ``inherited`` marks verdicts that come from aliases.
    URLs that differ in their query are different pages. Null or malformed URLs have
    an empty host and path, fit no rule and are allowed."""
    edges = links.select(name_of(F.col("source")).alias("a"), name_of(F.col("target")).alias("b")).where("a <> '' and b <> ''")
    groups = components(keep(edges.distinct(), "page_links"))
    host, path = (F.regexp_extract("node", pattern, 1) for pattern in (r"(?s)^([^/?]*)", r"(?s)^[^/?]*([^?]*)"))
    verdicts = (
        groups.withColumn("own", fitting_rule(host, path, rules)["verdict"]).groupBy("component")
        .agg(F.min("own").alias("inherited"))  # 'allow' sorts before 'block'
    )
    inherited = groups.join(verdicts.where("inherited is not null"), "component").select("node", "inherited")
    judged = pages.select("page_id", name_of(F.col("url")).alias("name"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return judged.join(inherited, F.col("name") == F.col("node"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"),
        (F.col("found").isNull() & F.col("inherited").isNotNull()).alias("inherited"),
    )
