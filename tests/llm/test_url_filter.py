import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from ebbwatch.llm import queries
from ebbwatch.llm.url_filter import apply_url_rules
from ebbwatch.runtime import create_local_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)

RULE_SCHEMA = "action string, host string, path string"

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://A.Example.NET/en/x#f",
    "http://example.net/EN/",
    "http://myexample.net/en/",
    "http://example.net.example.com/de/?u=http://org/fr/",
    "http://example.net:80/en/",
    "http://.net/",
    "http://net./",
    "http://É.org/fr/\n",
    "http://example-x.net/en/",
    "http://a.org/fr/" + "x" * 100_000,
]


def reference_url_filter(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), action, rule_host + prefix)
        for action, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def make_urls_df(spark, urls: list):
    return create_local_df(spark, [(url,) for url in urls], "url string").repartition(6)


def test_nested_rules_across_ranges_match_brute_force(spark, at_scale):
    rng = random.Random(5)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_depth))
        )
        return host, "/" + "".join(rng.choices("x/y", k=rng.randint(0, max_depth)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(90)
    ]
    rules += [*queries.URL_RULES, ("allow", "b", "/x"), ("block", "b", "/x")]
    urls = EDGE_CASE_URLS * 2 + [
        "http://" + "".join(generate_host_and_path(5)) for _ in range(1500)
    ]
    pages_df = add_conflicting_columns(make_urls_df(spark, urls))
    verdicts_df = apply_url_rules(
        pages_df, create_local_df(spark, rules, RULE_SCHEMA), default="block"
    )
    assert_conflicting_columns_preserved(verdicts_df, "host", "rule")
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *reference_url_filter(url, rules, "block")) for url in urls],
    )


def test_skewed_host_is_spread_across_partitions(spark):
    rules_df = create_local_df(
        spark, [("block", "Example.NET", None), ("allow", None, "/")], RULE_SCHEMA
    )
    pages_df = make_urls_df(spark, [f"http://example.net/{i}" for i in range(4000)])
    verdicts_df = apply_url_rules(pages_df, rules_df)
    partition_counts = collect_rows(
        verdicts_df.groupBy(spark_partition_id(), "rule", "verdict").count()
    )
    assert {row[1:3] for row in partition_counts} == {("example.net", "block")}
    assert max(row[3] for row in partition_counts) < 1000


def test_handles_empty_tables_and_rejects_unknown_actions(spark):
    empty_rules_df = create_local_df(spark, [], RULE_SCHEMA)
    pages_df = make_urls_df(spark, ["http://a/b"])
    assert collect_rows(apply_url_rules(make_urls_df(spark, []), empty_rules_df)) == []
    assert collect_rows(apply_url_rules(pages_df, empty_rules_df)) == [
        ("http://a/b", "a", "/b", None, "allow")
    ]
    with pytest.raises(Exception, match="action must be one of"):
        apply_url_rules(
            pages_df, create_local_df(spark, [("deny", "a", "/")], RULE_SCHEMA)
        ).collect()


def test_url_verdicts_query_matches_brute_force(spark, sample_dir):
    pages = collect_rows(
        queries.read_corpus_table(spark, sample_dir, "pages").select("page_id", "url")
    )
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir),
        [
            (page_id, *reference_url_filter(url, queries.URL_RULES))
            for page_id, url in pages
        ],
    )
