"""Allow and block decisions for URLs, shared by all addresses of the same page.

A rule names a host and a path; it fits that host and its subdomains, for paths that
start with its own, and the longest fitting rule decides. A URL without a rule takes
the decision of its aliases. Redirects and canonical links are edges between
addresses, and connected components over them find the aliases, however long the
chain: a component with an allowed address is allowed, else one with a blocked
address is blocked, else the default holds.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.tables import read_table
from kontora.operators.graph import connected_components
from kontora.runtime import stage

#: Host, path and verdict of each rule.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DEFAULT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """One name for a page's address: host, path and query, without scheme and fragment."""
    return F.concat(host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def apply_rules(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule`` (host and path of the longest fitting rule) and ``decision`` to ``host`` and ``path``."""
    ordered = sorted(rules, key=lambda rule: (-len(rule[0]) - len(rule[1]), rule))
    rule = decision = F.lit(None).cast("string")
    for name, start, verdict in reversed(ordered):
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        rule, decision = F.when(fits, name + start).otherwise(rule), F.when(fits, verdict).otherwise(decision)
    return urls.withColumns({"rule": rule, "decision": decision})


def _join(page: str | None, base: str, target: str) -> str:
    """A target as an absolute URL, seen from a page and the base that it states."""
    try:
        return urljoin(urljoin(page or "", base), target)
    except ValueError:  # not a URL, such as an unclosed bracket in the host
        return ""


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``url`` and ``target`` of the canonical links and redirects that pages state.

    Relative targets are resolved against the page's base, which is its own URL if it states
    no other. Targets that are no http(s) address then are left out.
    """
    tags = F.regexp_extract_all(html_column, F.lit(
        r"""(?is)<(?:link\b[^>]*\brel\s*=\s*["']?canonical\b|meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*>"""), F.lit(0))
    before = F.regexp_extract_all(html_column, F.lit(r"""(?is)<link\b[^>]*\bhref[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""), F.lit(0))

    @F.arrow_udf("string")
    def resolve(page: pa.Array, base: pa.Array, target: pa.Array) -> pa.Array:
        return pa.array(map(_join, page.to_pylist(), base.to_pylist(), target.to_pylist()), pa.string())

    base = F.regexp_extract(html_column, r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1)
    found = pages.select(F.col(url_column).alias("url"), base.alias("base"), F.explode(F.array_union(tags, before)).alias("tag"))
    target = F.regexp_extract("tag", r"""(?is)\b(?:href|url)\s*=\s*["']?\s*([^"'\s>]+)""", 1)
    plain = [F.replace(one, F.lit("&amp;"), F.lit("&")) for one in (F.col("base"), target)]
    return (found.where(target != "").select("url", resolve("url", *plain).alias("target"))
            .where(F.col("target").rlike("(?i)^https?://[^/?#]")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]], url_column: str = "url",
               default: str = DEFAULT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``links`` has ``url`` and ``target``: redirects and canonical links, also through
    addresses that ``pages`` lacks. NULL and malformed URLs have an empty host and
    path, no aliases and the default verdict. Columns of ``pages`` with one of
    the new names are replaced.
    """
    ends = links.select(_address(F.col("url")).alias("url"), _address(F.col("target")).alias("target"),
                        F.explode(F.array("url", "target")).alias("end"))
    ends = stage(ends.where("url != '' and target != ''").select(
        _address(F.col("end")).alias("address"), F.concat_ws(" ", "url", "target").alias("link"),
        host(F.col("end")).alias("host"), path(F.col("end")).alias("path")))
    judged = apply_rules(pages.withColumns({"host": host(F.col(url_column)), "path": path(F.col(url_column))}), rules)
    if not ends.limit(1).count():
        return judged.withColumn("verdict", F.coalesce("decision", F.lit(default))).drop("decision")
    aliases = connected_components(ends.select("address", "link"), "address", "link")
    shared = (apply_rules(ends, rules).join(aliases, "address").groupBy("label").agg(
        F.min("decision").alias("shared")))  # of "allow" and "block", allow comes first
    aliases = aliases.join(shared, "label").select(F.col("address").alias("_address"), "shared")
    return (judged.withColumn("_own", _address(F.col(url_column)))
            .join(aliases, F.col("_own") == F.col("_address"), "left")
            .withColumn("verdict", F.coalesce("decision", "shared", F.lit(default)))
            .drop("decision", "shared", "_own", "_address"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table, by ``RULES`` and the links that the pages state."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages), RULES).select(
        "page_id", "host", "path", "rule", "verdict")
