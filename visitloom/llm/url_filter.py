"""Allow or block URLs by host and path rules, using only built-in DataFrame functions.

Each URL is expanded into lookup expressions, each consisting of a host suffix and a path prefix. These are equi-joined
to the rules on a four-byte SHA-256 prefix, and each match is verified against the full digest. Only the label counts
and path lengths that occur in the rules are generated, so a long URL costs no more than a short one.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.plans.joins import skew_join

RULES_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (host, path, verdict) rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules)).cast(
        f"array<struct<{RULES_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return the `page_id`, `host`, `path`, matching `rule` and `verdict` for each (`page_id`, `url`) row.

    The host follows the first `://` and has A-Z lower-cased; the path ends before any `?` or `#`. Both are empty for a
    null URL or one without `://`. A rule (`host`, `path`, and `verdict` allow or block) matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then the one with the
    longer host, then block. If no rule matches, `rule` is null and the verdict is `default`.

    Duplicate rows and null ids are evaluated like any other row. A null rule path is treated as empty, a rule without
    a host matches nothing, and any other verdict raises an error. Extra columns are ignored, and empty input returns
    no rows.
    """
    rules = _validate_rules(rules)
    lower_host = _ascii_lower(_extract_url_part(1))
    urls = pages.select(
        "page_id", lower_host.alias("host"), _extract_url_part(2).alias("path")
    )

    # A shape is a (host label count, path length) pair, so the product of their maximums bounds this collect.
    rule_shapes = sorted(
        rules.select(F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .collect()
    ) or [(1, 0)]
    # Truncate URLs to the parts a rule can match, so URLs that share those parts are evaluated only once.
    max_labels, max_path_length = map(max, zip(*rule_shapes))
    truncated_urls = urls.withColumns(
        {
            "host_stem": F.substring_index("host", ".", -max_labels),
            "path_stem": F.substring("path", 1, max_path_length),
        }
    )
    expressions = _build_lookup_expressions(
        truncated_urls.select("host_stem", "path_stem").distinct(), rule_shapes
    )

    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.length("host"), "verdict", rule.alias("rule")
    )
    hashed_rules = _hash_expressions(rules, prefix_bytes).select(
        "prefix", F.col("digest").alias("listed"), precedence.alias("winner")
    )
    candidates = skew_join(
        _hash_expressions(expressions, prefix_bytes), hashed_rules, "prefix"
    )
    best_matches = candidates.groupBy("host_stem", "path_stem").agg(
        F.expr("max(winner) FILTER (WHERE digest = listed) AS winner")
    )

    urls_with_rules = skew_join(
        truncated_urls, best_matches, "host_stem", "left", also_on=["path_stem"]
    )
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return urls_with_rules.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    is_valid = F.col("verdict").isin("allow", "block")
    return rules.filter("host != ''").select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(is_valid, F.col("verdict"))
        .otherwise(F.raise_error("a rule must allow or block"))
        .alias("verdict"),
    )


def _build_lookup_expressions(
    truncated_urls: DataFrame, rule_shapes: list[tuple[int, int]]
) -> DataFrame:
    """Expand each truncated URL into a `host` suffix and `path` prefix per rule shape, if its path is long enough."""
    label_counts, path_lengths = (F.lit(list(values)) for values in zip(*rule_shapes))
    expanded = truncated_urls.select(
        "*",
        F.inline(F.arrays_zip(label_counts, path_lengths)).alias("labels", "length"),
    )
    return expanded.filter("length <= length(path_stem)").selectExpr(
        "host_stem",
        "path_stem",
        "substring_index(host_stem, '.', -labels) AS host",
        "left(path_stem, length) AS path",
    )


def _hash_expressions(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    digests = expressions.withColumn(
        "digest", F.unhex(F.sha2(F.concat_ws("#", "host", "path"), 256))
    )
    return digests.withColumn(
        "prefix",
        F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, -10).cast("long"),
    )


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
