"""Tests for URL filtering rules and path templates. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from peakpay.llm.queries import CRAWL_RULES
from peakpay.llm.urls import Rule, TreeSettings, filter_urls
from tests.llm.corpus import vocabulary, with_conflicting_columns
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, capsys):
    deep_path = "/a" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/1", "", "", None, "allow"),
        (
            "HTTP://Shop.EXAMPLE.com/en/1?q=/x#y",
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/1", "example.com:80", "/en/1", None, "allow"),
        ("://net/es/x://com/", "net", "/es/x://com/", "net/es/", "block"),
        ("http://É.net/fr/\nx#/es/", "É.net", "/fr/\nx", "net/fr/", "block"),
        (
            "http://casino.example.com/de/1",
            "casino.example.com",
            "/de/1",
            "com/",
            "allow",
        ),
        (f"http://deep.org{deep_path}", "deep.org", deep_path, None, "allow"),
    ]
    ids = [None, 7, 7, *range(len(cases) - 3)]
    rows = [(page_id, case[0]) for page_id, case in zip(ids, cases, strict=True)] * 2
    result_df = filter_urls(
        with_conflicting_columns(create_df(spark, rows, "page_id long, url string")),
        CRAWL_RULES,
    )
    assert "Python" not in get_physical_plan(result_df, capsys)
    expected = [
        (page_id, *case[1:]) for page_id, case in zip(ids, cases, strict=True)
    ] * 2
    assert collect_sorted(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_sparse_labels_propagate_to_path_template_within_host(spark):
    names = vocabulary("ka")[0][100:140]
    labelled = [
        (f"a.org/user/{name}/buy/{name}s", n < 5 or None)
        for n, name in enumerate(names)
    ]
    labelled += [
        (f"a.org/user/{name}/about", False if n < 5 else None)
        for n, name in enumerate(names)
    ]
    labelled += [
        (f"b.org/{segment}/{n}", n < 2 or None)
        for segment in ("print", "share")
        for n in range(4)
    ]
    labelled += [(f"b.org/news/{n}", n == 0) for n in range(40)]
    labelled += [
        ("b.org/new/1", None),
        ("c.org/print/1", None),
        ("d.org/x/1", True),
        ("d.org/x/9f8e7d6c-5b4a", None),
    ]
    labelled += [(f"win-casino.org/p/{n}", None) for n in range(3)] + [
        (f"roads.org/p/{n}", None) for n in range(3)
    ]
    rows = [(n, f"https://{url}", label) for n, (url, label) in enumerate(labelled)]
    result_df = filter_urls(
        create_df(spark, rows, "page_id long, url string, bad boolean"),
        unwanted=col("bad"),
    )
    results = {
        row.host + row.path: (row.template, row.verdict, row.purity)
        for row in result_df.collect()
    }

    assert results[f"a.org/user/{names[-1]}/buy/{names[-1]}s"] == (
        "/user/*/buy/*",
        "block",
        pytest.approx(6 / 7),
    )
    assert results[f"a.org/user/{names[-1]}/about"] == (
        "/user/*/about",
        "allow",
        pytest.approx(1 / 7),
    )
    assert (
        results["b.org/print/3"]
        == results["b.org/share/3"]
        == ("/{print|share}/*", "block", pytest.approx(5 / 6))
    )
    assert results["b.org/news/0"][:2] == ("/news/*", "allow")
    assert results["b.org/new/1"] == ("/new/*", "allow", 0.5)
    assert results["c.org/print/1"] == ("/print/*", "allow", 0.5)
    assert results["d.org/x/9f8e7d6c-5b4a"] == ("/x/*", "allow", pytest.approx(2 / 3))
    assert [results[f"{host}/p/0"][1] for host in ("win-casino.org", "roads.org")] == [
        "block",
        "allow",
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        Rule("maybe", "com")
    with pytest.raises(ValueError):
        TreeSettings(min_variants=4)
