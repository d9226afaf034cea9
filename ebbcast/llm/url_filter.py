"""URL allowlist and blocklist filtering without a join.

Each URL is expanded into candidate keys: a host suffix followed by a path prefix. The candidate
keys of the whole corpus form the universe of a Bloom filter cascade that stores the rules. A second
cascade, built over the rules alone, identifies the block rules. Matching is then a single narrow
transformation, unaffected by host skew. Only rule sets too large to embed in a query plan (many
millions of rules) fall back to a join, with identical results. No Python runs on the executors.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.bloom_cascade import BloomCascade, PlanTooLargeError
from ebbcast.llm.columns import ascii_lower, extract_host, coalesce_empty, extract_path
from ebbcast.llm.skew import SaltedGroups
from ebbcast.sources.workspace import materialise

logger = logging.getLogger(__name__)

RULE_SCHEMA = "host string, path string, verdict string"

# The cascade is probed once per rule shape, i.e. per distinct (host label count, path length).
MAX_RULE_SHAPES = 10_000


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _host_suffix(n_labels: Column) -> Column:
    return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)


def _precedence(key: Column) -> Column:
    host_length = F.length(F.substring_index(key, "/", 1))
    return F.struct(
        F.length(key).alias("length"), host_length.alias("host"), key.alias("key")
    )


def _clean_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(coalesce_empty("host"))
    path = F.regexp_replace(coalesce_empty("path"), r"^(?=[^/])", "/")
    is_valid = (
        (host != "") & ~host.contains("/") & F.col("verdict").isin("allow", "block")
    )
    return rules.filter(is_valid).select(
        F.concat(host, path).alias("key"),
        host.alias("domain"),
        _count_host_labels(host).alias("n_labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _collect_rule_shapes(rules: DataFrame) -> list[dict[str, int]]:
    shapes = (
        rules.select("n_labels", "path_length").distinct().take(MAX_RULE_SHAPES + 1)
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise PlanTooLargeError(f"The rules have over {MAX_RULE_SHAPES} shapes.")
    return [shape.asDict() for shape in shapes]


def _candidate_keys(shapes: list[dict[str, int]]) -> Column:
    def build_key(shape: Column) -> Column:
        return F.concat(_host_suffix(shape.n_labels), F.left("path", shape.path_length))

    schema = "array<struct<n_labels int, path_length int>>"
    return F.transform(F.from_json(F.lit(json.dumps(shapes)), schema), build_key)


def _match_by_cascade(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching rule and its verdict (null if none) using per-row expressions."""
    shapes = _collect_rule_shapes(rules)
    keys = _candidate_keys(shapes)
    universe = urls.select(F.explode(keys).alias("key"))
    rule_cascade = BloomCascade.build(rules, universe, urls.count() * len(shapes))
    block_cascade = BloomCascade.build(
        rules.filter("verdict = 'block'"), rules, rules.count()
    )

    rule = F.col("rule")
    longest_match = F.array_max(
        F.transform(F.filter(keys, rule_cascade.contains), _precedence)
    )["key"]
    verdict = F.when(
        rule.isNotNull(),
        F.when(block_cascade.contains(rule), "block").otherwise("allow"),
    )
    return urls.withColumn("rule", longest_match).withColumn("verdict", verdict)


def _join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Join URLs to a lookup table that is unique on ``join_key``, salting to handle skew."""
    groups = SaltedGroups(df, join_key, spread_by="address")
    return groups.join(groups.agg().join(lookup, join_key))


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching rule and its verdict using joins, for rule sets of any size.

    Each distinct URL is expanded only to the path lengths used by the rules for its own domains.
    """
    max_labels = F.lit(rules.agg(F.max("n_labels")).first()[0])
    path_lengths = rules.groupBy("domain").agg(
        F.collect_set("path_length").alias("lengths")
    )
    # "block" sorts after "allow", so it takes precedence when rules conflict.
    verdicts = rules.groupBy("key").agg(F.max("verdict").alias("verdict"))

    url_groups = SaltedGroups(urls, "host", "path", spread_by="page_id")
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels(F.col("host")), max_labels)
    )
    domains = materialise(url_groups.agg()).select(
        F.struct("*").alias("address"),
        F.explode(F.transform(depths, _host_suffix)).alias("domain"),
    )
    keys = F.transform(
        "lengths", lambda length: F.concat("domain", F.left("address.path", length))
    )
    candidates = _join_lookup(domains, path_lengths, "domain").select(
        "address", F.explode(F.array_distinct(keys)).alias("key")
    )
    best = F.max_by(
        F.struct(F.col("key").alias("rule"), "verdict"), _precedence(F.col("key"))
    )
    matches = (
        _join_lookup(candidates, verdicts, "key")
        .groupBy("address")
        .agg(best.alias("best"))
    )
    return url_groups.join(matches.select("address.*", "best.*"), "left")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the host, path, matching rule and verdict for each (page_id, url) row.

    A rule (host, path, verdict) matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest rule takes precedence, with ties broken by the longer host. If no
    rule matches, the rule is null and the verdict is ``default``.

    A null url, or one without ``://``, has an empty host and path. URLs may have any length. Rows
    are evaluated independently, so null and duplicate ids pass through, and empty input returns an
    empty result. A rule listed with both verdicts blocks. A null rule path matches every path.
    Rules with no host, a slash in the host or a verdict other than allow or block are ignored.
    """
    if default not in ("allow", "block"):
        raise ValueError(f"default must be 'allow' or 'block', got {default!r}.")
    rules = _clean_rules(rules)
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    try:
        matched = _match_by_cascade(urls, rules)
    except PlanTooLargeError as error:
        logger.warning("%s The rules are joined instead.", error)
        matched = _match_by_join(urls, rules)
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return matched.select(*urls.columns, "rule", verdict)
