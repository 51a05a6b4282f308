"""Allow or block pages by host and path, without joining them to the rules."""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumphouse.llm.bloom_cascade import build_cascade
from pumphouse.sources.scratch import materialise

# A cascade of this many rules stays under 20 MB, even with a trillion non-matching keys.
RULES_PER_CASCADE = 1 << 22

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build a page's lookup keys from host suffixes and path prefixes of the lengths in ``rules``."""
    depths, lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    suffixes = F.transform(
        F.lit(sorted(depths)).cast("array<int>"),
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    prefix_lengths = F.filter(
        F.lit(sorted(lengths)).cast("array<int>"), lambda n: n <= F.length("path")
    )
    return F.flatten(
        F.transform(
            F.array_distinct(suffixes),
            lambda suffix: F.transform(
                prefix_lengths, lambda n: F.concat(suffix, F.left("path", n))
            ),
        )
    )


def _best_rule(pages: DataFrame, rules: DataFrame) -> Column:
    """Return a page's best matching rule as a struct that sorts by precedence, or null if none."""
    keys = _candidate_rule_keys(rules)
    rule_cascade = build_cascade(rules, pages.select(F.explode(keys).alias("key")))
    block_cascade = build_cascade(rules.filter(F.col("verdict") == "block"), rules)

    def rank_rule(rule: Column) -> Column:
        verdict = (
            F.when(block_cascade.holds(rule), "block")
            .otherwise("allow")
            .alias("verdict")
        )
        return F.struct(F.length(rule).alias("length"), verdict, rule.alias("rule"))

    return F.array_max(F.transform(F.filter(keys, rule_cascade.holds), rank_rule))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A rule matches pages on
    its host or any subdomain whose path starts with the rule's path, which is empty or starts with
    a slash. The longest match takes precedence, ties resolve to 'block', and unmatched pages get
    ``default``.

    Two Bloom filter cascades replace the join. One separates rule keys from all other candidate
    keys in ``pages``; the other separates block rules from allow rules. Pages are never shuffled,
    so host skew is harmless. More than ``rules_per_cascade`` rules are hashed into shards of about
    that size. Each shard needs its own pass over the hosts and paths, but the result is the same.

    A URL that is null or has no ``://`` has an empty host and path. Duplicate rows and rows with a
    null id are evaluated like any other, and empty input produces an empty result. Rules without a
    host or a verdict are ignored, and a null rule path is treated as empty.
    """
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = (
        rules.filter((F.col("host") != "") & F.col("verdict").isin("allow", "block"))
        .select(
            _ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .withColumn("key", F.concat("host", "path"))
    )
    n_shards = max(1, math.ceil(rules.count() / rules_per_cascade))
    first, *rest = (
        rules.filter(F.pmod(F.hash("key"), n_shards) == n) for n in range(n_shards)
    )
    result = parsed.withColumn("winner", _best_rule(parsed, first))
    for shard in rest:
        # Materialise the best matches so far to keep earlier cascades out of the next query plan.
        result = materialise(result, "judged-urls")
        result = result.withColumn(
            "winner", F.greatest("winner", _best_rule(result, shard))
        )
    return result.select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
