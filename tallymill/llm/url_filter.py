"""URL allow/block filtering that propagates blocks to aliases, using only DataFrame operations.

A blocked page is often served under several URLs. Redirects and canonical links identify URLs of
the same page, so a block applies to the whole connected component of the alias graph. Explicitly
allowed URLs stay allowed and do not propagate blocks. This prevents a blocked page from getting a
trusted page, or its aliases, blocked by declaring it as canonical.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.columns import let, text_or_empty
from tallymill.llm.components import min_value_in_component
from tallymill.operators.joins import join_lookups
from tallymill.parallelism import repartition_small_input
from tallymill.workspace import materialise

ALLOW, BLOCK = "allow", "block"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)="

# Match comments and scripts in full so that tags inside them are ignored.
HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
CANONICAL_LINK = r"""(?is)^link\b.*\srel\s*=\s*(["'][^"']*)?\bcanonical\b"""
META_REFRESH = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
LINK_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']*)"""
REFRESH_TARGET = r"""(?i)\burl\s*=\s*["']?\s*([^\s"']*)"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``classify_urls`` from a short list of ``(action, host, path)``."""
    rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1, numPartitions=1).select(
        F.explode(rules_array).alias("rule")
    )
    return rules_df.select(*(F.col("rule")[i] for i in range(3))).toDF(
        "action", "host", "path"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of`` for each input row.

    ``rules`` (``action``, ``host``, ``path``) can be any size. A rule matches URLs on its host or
    any subdomain by path prefix. The longest rule takes precedence, and ties resolve to allow. A
    page with no matching rule is blocked if it is an alias of a blocked URL, given in ``alias_of``.

    Aliases come from canonical links and meta refreshes in the HTML, and from ``redirects`` (the
    ``url`` and ``location`` of HTTP redirects). Their endpoints need not be in ``pages``. URLs that
    differ only in scheme, fragment or tracking parameters are treated as equal.

    A null URL, or one without ``://``, has an empty host and path, no aliases, and is allowed.
    Null HTML has no links. Rules with a null or an unknown action are ignored. Ids may be null or
    duplicated, and empty input returns no rows.
    """
    alias_targets = _extract_alias_targets(text_or_empty(html_column))
    pages = materialise(
        repartition_small_input(
            pages.select(id_column, url_column, html_column)
        ).select(
            F.col(id_column).alias("id"),
            text_or_empty(url_column).alias("url"),
            alias_targets.alias("to"),
        )
    )
    links = pages.select("url", F.explode("to").alias("location"))
    if redirects is not None:
        links = links.union(redirects.select("url", "location").dropna())
    links = materialise(
        links.select(
            "url", _resolve_url(F.col("url"), F.col("location")).alias("location")
        )
    )

    urls = pages.select("url").union(
        links.select(F.explode(F.array("url", "location")))
    )
    url_rules = materialise(_with_matching_rule(urls.distinct(), rules))
    blocked_aliases = materialise(_find_blocked_aliases(url_rules, links))
    verdicts = join_lookups(url_rules, {"node": blocked_aliases}, "left").select(
        "url",
        "rule",
        F.coalesce("action", F.nvl2("blocked", F.lit(BLOCK), F.lit(ALLOW))).alias(
            "verdict"
        ),
        F.when(F.isnull("action"), F.col("blocked")).alias("alias_of"),
    )
    return join_lookups(pages.drop("to"), {"url": materialise(verdicts)}).select(
        F.col("id").alias(id_column),
        _extract_host(F.col("url")).alias("host"),
        _extract_path(F.col("url")).alias("path"),
        "rule",
        "verdict",
        "alias_of",
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``url`` with its normalised form ``node``, best ``rule`` match and ``action``."""
    host = _ascii_lower(F.col("host"))
    url = F.col("url")
    rule_name = F.concat(host, "path")
    rules_by_host = materialise(
        rules.filter(
            F.col("action").isin(ALLOW, BLOCK) & (host != "") & rule_name.isNotNull()
        ).select(
            host.alias("suffix"),
            "path",
            F.struct(
                (-F.length(rule_name)).alias("order"), "action", rule_name.alias("rule")
            ).alias("fit"),
        )
    )
    max_labels = (
        rules_by_host.agg(F.max(_count_host_labels(F.col("suffix")))).first()[0] or 1
    )
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels(_extract_host(url)), F.lit(max_labels))
    )
    suffixes = urls.select(
        "url", _extract_host(url).alias("host"), F.explode(depths).alias("n")
    ).select("url", F.expr("substring_index(host, '.', -n)").alias("suffix"))
    return (
        join_lookups(suffixes, {"suffix": rules_by_host}, "left")
        .groupBy("url")
        .agg(
            F.min(
                F.when(_extract_path(url).startswith(F.col("path")), F.col("fit"))
            ).alias("fit")
        )
        .select("url", _normalize_url(url).alias("node"), "fit.rule", "fit.action")
    )


def _find_blocked_aliases(url_rules: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ``node`` in a blocked component to that component's minimum ``blocked`` URL."""
    node_actions = materialise(
        url_rules.dropna().groupBy("node").agg(F.min("action").alias("action"))
    )
    allowed = node_actions.filter(F.col("action") == ALLOW).select("node")
    blocked = node_actions.filter(F.col("action") == BLOCK).select(
        "node", F.col("node").alias("value")
    )
    all_edges = links.select(
        _normalize_url(F.col("url")).alias("a"),
        _normalize_url(F.col("location")).alias("b"),
    )
    edges = join_lookups(
        all_edges, {key: allowed.toDF(key) for key in all_edges.columns}, "left_anti"
    )
    propagated = blocked.union(min_value_in_component(blocked, edges))
    return propagated.groupBy("node").agg(F.min("value").alias("blocked"))


def _extract_alias_targets(html: Column) -> Column:
    """Extract the distinct target URLs of a page's canonical links and meta refreshes."""

    def extract_target(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(CANONICAL_LINK), F.regexp_extract(tag, LINK_TARGET, 1)
        )
        target = canonical.when(
            tag.rlike(META_REFRESH), F.regexp_extract(tag, REFRESH_TARGET, 1)
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    targets = F.transform(F.regexp_extract_all(html, F.lit(HEAD_TAGS)), extract_target)
    return F.array_distinct(F.filter(targets, lambda target: target != ""))


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL. The scheme may not be preserved."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    path = F.regexp_extract(reference, "^[^?#]*", 0)
    base_dir = F.regexp_extract(_extract_path(base), "(?s)^/(.*/)", 1)
    path_from_root = F.when(path.startswith("/"), F.substr(path, F.lit(2)))
    path_from_root = path_from_root.otherwise(F.concat(base_dir, path))
    segments = F.split(F.regexp_replace(path_from_root, r"(^|/)\.\.?$", "$0/"), "/")
    full_path = F.when(path == "", _extract_path(base)).otherwise(
        F.aggregate(segments, F.lit(""), apply_segment)
    )
    query_and_fragment = F.substr(reference, F.length(path) + 1)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(F.lit("http:"), reference))
        .when(reference.rlike("^(#|$)"), base)
        .otherwise(
            F.concat(
                F.lit("http://"), _extract_host(base), full_path, query_and_fragment
            )
        )
    )


def _normalize_url(url: Column) -> Column:
    """Normalise a URL to its host, path and non-tracking parameters, or null if it has no host."""
    query_params = F.filter(
        F.split(F.regexp_extract(url, URL_PARTS, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    query = let(
        F.array_join(query_params, "&"), lambda joined: F.when(joined != "", joined)
    )
    host_and_path = F.concat(
        _extract_host(url), F.regexp_replace(_extract_path(url), "^$", "/")
    )
    return F.when(_extract_host(url) != "", F.concat_ws("?", host_and_path, query))


def _extract_host(url: Column) -> Column:
    return _ascii_lower(F.regexp_extract(url, URL_PARTS, 1))


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(url, URL_PARTS, 2)


def _count_host_labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())
