"""All URLs in these tests are synthetic."""

import random

import pytest

from riskloom.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.samples import (
    WORDS,
    assert_no_python_udfs,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples

PAGES = "page_id bigint, url string"
LABELS = "url string, blocked boolean"
BLOCK_ALL_MODEL = UrlModel((0.0,) * 8, 5.0)
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "example.com", "/en/"),
]


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs with random hosts; blocked URLs have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host, path_segment = rng.sample(WORDS, 2)
        keyword_location = rng.choice(["host", "path", None, None])
        host += (
            rng.choice(["casino", "-pills"])
            if keyword_location == "host"
            else rng.choice(WORDS)
        )
        path_segment = "free-spins" if keyword_location == "path" else path_segment
        rows.append(
            (
                f"https://{host}.example.org/{path_segment}/{rng.randrange(9999)}",
                keyword_location is not None,
            )
        )
    return rows


def test_classifier_generalizes_to_unseen_hosts(spark):
    edge_case_rows = [
        (None, True),
        ("no label", None),
        ("", False),
        ("tie", True),
        ("tie", False),
        ("tie", False),
    ]
    model = train_url_model(
        with_conflicting_columns(
            table(spark, make_labelled_urls(1, 900) + edge_case_rows, LABELS), "label"
        ),
        600,
    )
    holdout_rows = make_labelled_urls(2, 500)
    classified_df = classify_urls(
        table(spark, [(i, url) for i, (url, _) in enumerate(holdout_rows)], PAGES),
        model,
    )
    is_correct = [
        (verdict == BLOCK) == holdout_rows[i][1]
        for i, verdict in to_sorted_tuples(classified_df, "page_id", "verdict")
    ]
    assert sum(is_correct) >= 0.98 * len(holdout_rows)


def test_url_parsing_and_rule_matching(spark, tmp_path):
    long_path = "/" + "é" * 200_000
    cases = [
        (
            "http://EXAMPLE.com/en/a?x=/#y",
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?q=/en/", "example.com", "", None, BLOCK),
        ("x?://É.Org:80/a\nb://c#d", "É.org:80", "/a\nb://c", None, BLOCK),
        ("http://a.com" + long_path, "a.com", long_path, "com/", ALLOW),
        *((url, "", "", None, BLOCK) for url in (None, "", "example.com/en/", "://")),
    ]
    rows = [(i, case[0]) for i, case in enumerate(cases)] + [(None, None)] * 2
    with_conflicting_columns(
        table(spark, rows, PAGES), "host", "rule", "verdict"
    ).write.parquet(f"{tmp_path}/pages")
    classified_df = classify_urls(
        spark.read.parquet(f"{tmp_path}/pages"), BLOCK_ALL_MODEL, RULES
    )
    assert_no_python_udfs(classified_df)
    assert "Exchange" not in get_physical_plan(classified_df)
    expected = [(None, "", "", None, BLOCK)] * 2 + [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]
    assert to_sorted_tuples(classified_df.drop("block_probability")) == expected


@pytest.mark.parametrize("labels", [[], [("http://fine.example/", False)]])
def test_allows_all_urls_when_trained_without_blocked_examples(spark, labels):
    model = train_url_model(table(spark, labels, LABELS), buckets=64)
    assert (
        classify_urls(table(spark, [(1, "http://casino.example/")], PAGES), model)
        .first()
        .verdict
        == ALLOW
    )
    assert classify_urls(table(spark, [], PAGES), model).count() == 0
