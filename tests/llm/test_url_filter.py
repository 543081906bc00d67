"""Tests for the range join between URLs and rules against a brute-force reference."""

import random
import re

from tests.compare import assert_rows_equal
from tests.llm.corpora import assert_matches_sql, make_df
from tickwarden.llm import queries
from tickwarden.llm.url_filter import RULES_SCHEMA, apply_url_rules

PAGES_SCHEMA = "page_id long, url string"


def brute_force_verdicts(pages, rules):
    for page_id, url in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        yield page_id, host, path, rule, verdict


def test_handles_subdomains_paths_ties_and_edge_cases(spark):
    long_path = "/es/" + "é" * 100_000
    cases = [
        (
            1,
            "https://WWW.Example.ORG/es/x?q#f",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            2,
            "https://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        (3, "https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (4, "https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (5, "https://example.org?x=/es/", "example.org", "", None, "allow"),
        (
            6,
            "https://example.org.Évil.net/es/",
            "example.org.Évil.net",
            "/es/",
            None,
            "allow",
        ),
        (7, "a://com/de/b://org/", "com", "/de/b://org/", "com/de/", "block"),
        (8, "http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        (9, "example.org/es/", "", "", None, "allow"),
        (10, None, "", "", None, "allow"),
        (11, "", "", "", None, "allow"),
        (
            12,
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        *[(None, "http://tie.test", "tie.test", "", "tie.test", "block")] * 2,
    ]
    rules = [
        *queries.URL_RULES,
        ("allow", "tie.test", ""),
        ("block", "TIE.test", None),
        ("block", None, "/"),
    ]
    result_df = apply_url_rules(
        make_df(spark, [case[:2] for case in cases], PAGES_SCHEMA),
        make_df(spark, rules, RULES_SCHEMA),
    )
    assert_rows_equal(result_df, [(case[0], *case[2:]) for case in cases])


def test_nested_rules_match_across_ranges_with_skewed_urls(spark, as_if_huge):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(150)
    ]
    pages = list(
        enumerate(
            ["http://" + "".join(random_host_and_path()) for _ in range(1500)]
            + ["http://ab.a/x/x"] * 750
        )
    )
    result_df = apply_url_rules(
        make_df(spark, pages, PAGES_SCHEMA),
        make_df(spark, rules, RULES_SCHEMA),
        default="block",
    )
    assert_rows_equal(result_df, brute_force_verdicts(pages, rules))


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_url_rules(
            make_df(spark, [], PAGES_SCHEMA), make_df(spark, [], RULES_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), queries.URL_VERDICTS_SQL, data_dir
    )
