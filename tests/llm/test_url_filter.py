"""Tests for the Bloom cascade against exact set membership, and URL rules against a reference join."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from pumphouse.llm import queries
from pumphouse.llm.bloom_cascade import build_cascade
from pumphouse.llm.url_filter import apply_url_rules
from tests.cross_check import connect_duckdb
from tests.llm.support import with_colliding_columns
from tests.support import get_final_plan, make_df, rows

RULE_SCHEMA = "host string, path string, verdict string"


def pages(*records):
    return with_colliding_columns(make_df("page_id bigint, url string", records))


def test_deep_cascade_is_exact_over_key_universe(spark):
    universe_df = spark.range(6000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = build_cascade(
        universe_df.filter("id % 7 = 0"), universe_df, error_rate=1 / 8
    )
    assert len(cascade.levels) > 3
    assert universe_df.filter(
        cascade.holds(F.col("key")) != (F.col("id") % 7 == 0)
    ).isEmpty()
    with pytest.raises(ValueError, match="over 100 bytes"):
        build_cascade(universe_df, universe_df, max_bytes=100)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://É.org/fr/http://b.net/": (
            "É.org",
            "/fr/http://b.net/",
            "org/fr/",
            "allow",
        ),
        "://net/\n": ("net", "/\n", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"a://{'b.' * 50_000}net/": (f"{'b.' * 50_000}net", "/", "net/", "block"),
    }
    records = [(None, ""), (0, next(iter(expected))), *enumerate(expected)]
    verdicts_df = apply_url_rules(pages(*records), spark.sql(queries.URL_RULES_SQL))
    assert rows(verdicts_df) == [(page_id, *expected[url]) for page_id, url in records]


def test_ties_resolve_to_block_and_incomplete_rules_are_ignored():
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "allow"),
        ("b.org", "/"),
    ]
    pages_df = pages((1, "http://a.org"), (2, "http://b.org/"))
    verdicts_df = apply_url_rules(
        pages_df, make_df(RULE_SCHEMA, rules), default="block"
    )
    assert rows(verdicts_df, "page_id", "rule", "verdict") == [
        (1, "a.org", "block"),
        (2, None, "block"),
    ]


@pytest.mark.parametrize("rules_per_cascade", [1000, 12])
def test_verdicts_match_brute_force_for_any_cascade_size(rules_per_cascade):
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product("abc", repeat=depth)
    ]
    host_paths = list(product(hosts, ["", "/", "/x", "/x/", "/x/y", "/y"]))
    rng = random.Random(0)
    rules = [
        (*host_path, rng.choice(["allow", "block"]))
        for host_path in rng.choices(host_paths[6:90], k=36)
    ]

    def get_expected_verdict(host, path):
        matches = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, "allow", None))[1:]

    pages_df = pages(
        *((n, f"http://{host}{path}") for n, (host, path) in enumerate(host_paths))
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(RULE_SCHEMA, rules), rules_per_cascade=rules_per_cascade
    )
    assert rows(verdicts_df, "page_id", "verdict", "rule") == [
        (n, *get_expected_verdict(*host_path)) for n, host_path in enumerate(host_paths)
    ]
    assert not re.search("Join|Exchange|Python|Arrow", get_final_plan(verdicts_df))


def test_handles_empty_pages_or_rules(spark):
    assert rows(apply_url_rules(pages(), spark.sql(queries.URL_RULES_SQL))) == []
    verdicts_df = apply_url_rules(pages((1, "http://a.net/")), make_df(RULE_SCHEMA, []))
    assert rows(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_query_matches_reference_sql_without_join_shuffle_or_python_udf(
    spark, data_dir
):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        assert rows(verdicts_df) == sorted(
            connection.sql(queries.URL_VERDICTS_SQL).fetchall()
        )
    assert not re.search("Join|Exchange|Python|Arrow", get_final_plan(verdicts_df))
