"""Rule-based URL filtering that propagates blocks to a page's aliases.

Redirects and canonical links mark two addresses as the same page. Their connected components form
alias classes, so a mirror or short link cannot be used to bypass a block.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import urls
from flowsentry.llm.components import connected_components, relabel
from flowsentry.sources.parquet import materialize, scratch_tables
from flowsentry.sources.small import create_local_df

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``apply_url_rules`` from a few ``(action, host, path)`` tuples."""
    rows = (dict(action=action, host=host, path=path) for action, host, path in rules)
    return create_local_df(spark, rows, "action string, host string, path string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each of ``pages`` (``page_id``, ``url``, ``html``).

    Each of ``rules`` (``action``, ``host``, ``path``) matches by path prefix on its host and all
    subdomains. The longest match applies, and allow wins ties. An unmatched URL is blocked if a
    rule blocks one of its aliases and no rule allows any of them; otherwise it is allowed.

    Aliases come from the pages' canonical links and refresh tags, the crawler's ``redirects``
    (``url``, ``target``), and ``urls.normalise_address``. Targets need not have been crawled.

    Returns one row per input row, with ``host``, ``path``, the matching ``rule``, ``alias_class``
    (the smallest address in the class) and ``decided_by`` (rule, alias or default). A URL that is
    null or has no host matches no rule and has no class. Rules with an unknown action or no host
    are ignored, and a null rule path matches all paths.
    """
    url = F.col("url")
    with scratch_tables(pages.sparkSession, "url-filter") as store:
        targets = urls.extract_redirect_targets(F.col("html")).alias("targets")
        crawled = store(pages.select("page_id", url, targets))
        links = crawled.select(url, F.explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects.select(url, "target"))
        links = store(
            links.select(
                url, urls.resolve_reference(F.col("target"), url).alias("target")
            )
        )

        all_urls = crawled.select(url).union(
            links.select(F.explode(F.array("url", "target")))
        )
        all_urls = store(
            _with_longest_matching_rule(all_urls, rules).withColumn(
                "alias_class", urls.address(url)
            )
        )
        explicit_edges = links.withColumns(
            {name: urls.address(F.col(name)) for name in links.columns}
        )
        implicit_edges = all_urls.select(
            "alias_class", urls.normalise_address(F.col("alias_class"))
        )
        components = connected_components(
            store(explicit_edges.union(implicit_edges)), store
        )
        all_urls = store(relabel(all_urls, "alias_class", components))

        matched_by_class = all_urls.where("rule IS NOT NULL").groupBy("alias_class")
        alias_verdicts = store(
            matched_by_class.agg(F.bool_or("allowed").alias("alias_allowed"))
        )
        joined = crawled.join(
            all_urls.join(alias_verdicts, "alias_class", "left"), "url", "left"
        )
        allowed = F.coalesce("allowed", "alias_allowed", F.lit(True))
        fallback_reason = F.when(F.isnotnull("alias_allowed"), "alias").otherwise(
            "default"
        )
        return materialize(
            joined.select(
                "page_id",
                urls.host(url).alias("host"),
                urls.path(url).alias("path"),
                "rule",
                F.when(allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
                "alias_class",
                F.when(F.isnotnull("allowed"), "rule")
                .otherwise(fallback_reason)
                .alias("decided_by"),
            )
        )


def _with_longest_matching_rule(all_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its longest matching ``rule`` and ``allowed`` flag.

    The join keys are host suffixes and path prefixes, using only the prefix lengths found in that
    domain's rules. This avoids a Cartesian product for hosts with many pages and many rules.
    """
    rules = rules.where(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        urls.ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        (F.col("action") == ALLOW).alias("allowed"),
    )
    rules = rules.groupBy("domain", "prefix").agg(F.bool_or("allowed").alias("allowed"))
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    suffixes = (
        F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    )
    lookup_keys = (
        all_urls.select("url", urls.host(F.col("url")).alias("host"))
        .select("url", F.explode(F.array_distinct(F.array(*suffixes))).alias("domain"))
        .join(prefix_lengths, "domain")
        .select("url", "domain", F.explode("lengths").alias("length"))
        .withColumn("prefix", F.left(urls.path(F.col("url")), "length"))
    )
    matches = lookup_keys.join(rules, ["domain", "prefix"])
    matches = matches.select(
        "url", F.concat("domain", "prefix").alias("rule"), "allowed"
    )
    best_match = F.max(F.struct(F.length("rule"), "allowed", "rule")).alias("best")
    candidates = matches.unionByName(all_urls, allowMissingColumns=True)
    return (
        candidates.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.allowed")
    )
