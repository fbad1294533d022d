import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from fieldlake.llm import queries
from fieldlake.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.corpora import (
    get_executed_plan,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
)

URLS_SCHEMA = "page_id long, url string"


def brute_force_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    matching_rules = [
        (len(domain + path_prefix), verdict, len(domain), domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict


def assert_matches_reference(spark, rows, rules, **options):
    pages_df = spark.createDataFrame(rows, URLS_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS page"
    )
    assert_rows_equal(
        apply_url_rules(pages_df, create_rules_df(spark, rules), **options),
        [(page_id, url, *brute_force_verdict(url, rules)) for page_id, url in rows],
    )


def test_edge_case_urls_match_reference(spark):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://borg/",
            "x://.org/",
        ],
        *[
            "HTTP://WWW.Example.ORG/en/12?x=/es/",
            "http://example.org/ES/",
            "http://Éxample.org/es/",
        ],
        *[
            "http://example.org?/es/",
            "http://example.org:80/es/",
            "http://a.com/de/://b.org/#/fr/",
        ],
        "http://" + "a." * 100_000 + "com/de/" + "b\n/" * 100_000,
    ]
    rows = [
        *enumerate(urls),
        (None, urls[5]),
        (None, urls[8]),
        (5, urls[5]),
        (5, urls[8]),
    ]
    assert_matches_reference(spark, rows, queries.URL_RULES)
    assert_matches_reference(spark, rows, [])
    assert_matches_reference(spark, [], queries.URL_RULES)


def test_colliding_hash_prefixes_and_tied_rules(spark):
    rng = random.Random(12)

    def random_host():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4)))

    def random_path():
        return ("/" + "".join(rng.choices("ab/", k=5)))[: rng.randrange(6)]

    rules = [
        (random_host(), random_path(), rng.choice(("allow", "block")))
        for _ in range(120)
    ]
    assert_matches_reference(
        spark,
        [(i, f"http://{random_host()}{random_path()}") for i in range(1500)],
        rules,
        prefix_bytes=1,
    )


def test_invalid_rules_are_ignored_and_null_path_matches_any_path(spark):
    rules = [
        (None, "/", "allow"),
        ("or", "g/", "allow"),
        ("org", "/", None),
        ("NET", None, "allow"),
    ]
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    pages_df = spark.createDataFrame(
        [(1, "http://a.org/"), (2, "http://a.net")], URLS_SCHEMA
    )
    result_df = apply_url_rules(pages_df, rules_df, default="block")
    assert_rows_equal(
        result_df.select("page_id", "rule", "verdict"),
        [(1, None, "block"), (2, "net", "allow")],
    )
    with pytest.raises(ValueError):
        apply_url_rules(pages_df, rules_df, default="maybe")


def test_sample_pages_match_reference(spark):
    result_df = queries.url_verdicts(spark, get_sample_folder("sf0.01"))
    rows = read_sample_rows("pages", "page_id", "url", size="sf0.01")
    assert_rows_equal(
        result_df,
        [
            (page_id, *brute_force_verdict(url, queries.URL_RULES))
            for page_id, url in rows
        ],
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|html", get_executed_plan(result_df)
    )
