import random
from collections import Counter

import duckdb

from apronlake.llm.queries import URL_RULES, get_reference_sql, url_verdicts
from apronlake.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.support import uses_python_udf, table
from tests.support import collect_rows


def run_url_filter(spark, urls, rules, **kwargs):
    pages_df = table(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(pages_df, create_rule_table(spark, rules), **kwargs)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        (
            "http://M.Example.ORG/en/10?x#y",
            "m.example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org.net/es/", "example.org.net", "/es/", None, "allow"),
        ("x://É.com/de/\n://a.org/", "É.com", "/de/\n://a.org/", "com/de/", "block"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(spark, [row[0] for row in expected] * 2, URL_RULES)
    assert Counter(collect_rows(result_df)) == Counter(expected * 2)
    assert not uses_python_udf(result_df)


def test_nested_rules_across_partitions_match_brute_force(spark, many_partitions):
    rng = random.Random(1)

    def make_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 3)))

    def make_path():
        return (
            "/" + "".join(rng.choices("xy/😀", k=rng.randint(0, 4)))
            if rng.random() < 0.9
            else ""
        )

    rules = [
        (rng.choice(["allow", "block"]), make_host(), make_path()) for _ in range(150)
    ]
    url_parts = [(make_host(), make_path()) for _ in range(400)] + [
        ("b.a", f"/x{n}") for n in range(200)
    ]

    def build_expected_row(host, path):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return (host, path, *max(matching_rules, default=(0, 0, "block", None))[2:])

    urls = [f"http://{host}{path}" for host, path in url_parts]
    invalid_rules = [(None, "a", "/"), ("block", None, None)]
    result_df = run_url_filter(spark, urls, rules + invalid_rules, default="block")
    actual = collect_rows(result_df, "host", "path", "verdict", "rule")
    assert Counter(actual) == Counter(build_expected_row(*parts) for parts in url_parts)


def test_applies_default_verdict_without_rules(spark):
    assert collect_rows(
        run_url_filter(spark, ["http://a.org/"], []), "rule", "verdict"
    ) == [(None, "allow")]


def test_url_verdicts_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    expected = connection.sql(get_reference_sql("url_verdicts")).fetchall()
    assert Counter(collect_rows(url_verdicts(spark, sample_dir))) == Counter(expected)
