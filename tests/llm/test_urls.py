import pytest

from innledger.llm.urls import classify_urls, train_url_classifier
from tests.llm.corpus import sort_rows, table, with_conflicting_columns
from tests.support import collect_sorted_rows

RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("tie.test", None, "allow"),
    ("tie.test", "", "block"),
    ("tie.test", "", "block"),
    (None, "/", "block"),
    ("org", "/", None),
]


def rules(spark, rows=()):
    return table(spark, "host string, path string, verdict string", rows)


def make_labelled_urls_df(spark, rows):
    return table(spark, "url string, blocked boolean", rows)


def make_urls_df(spark, urls):
    return table(spark, "url string", [(url,) for url in urls])


@pytest.fixture(scope="module")
def classifier(spark):
    """Return a classifier trained on synthetic URLs."""
    rows = [(f"http://casino{i}.test/{i}", True) for i in range(20)]
    rows += [(f"http://site{i}.test/pills/{i}", True) for i in range(20)]
    rows += [(f"http://site{i}.test/news/{i}", False) for i in range(50)]
    return train_url_classifier(
        make_labelled_urls_df(spark, [*rows, (None, False), ("http://x/", None)])
    )


def test_longest_matching_rule_takes_precedence(spark, classifier, as_if_large):
    cases = [
        (
            "https://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "h://b.www.example.com/en/",
            "b.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://casino1.com/EN/a://b", "casino1.com", "/EN/a://b", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.org/news/\n", "É.org", "/news/\n", None, "allow"),
        ("http://tie.test", "tie.test", "", "tie.test", "block"),
        ("http://tie.test", "tie.test", "", "tie.test", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    host = "a." * 30_000 + "com"
    path = "/" + "é" * 100_000
    cases.append((f"http://{host}{path}", host, path, "com/", "allow"))
    pages = with_conflicting_columns(
        make_urls_df(spark, [case[0] for case in cases]), "verdict", "rules"
    )
    result = classify_urls(pages, rules(spark, RULES), classifier)
    actual = collect_sorted_rows(
        result, "url", "host", "path", "rule", "verdict", "score"
    )
    assert actual == sort_rows([(*case, "mine") for case in cases])


def test_classifies_unseen_urls_by_host_and_path(spark, classifier):
    held_out = [
        "http://mycasino.test/",
        "http://site77.test/news/x",
        "http://site77.test/pills/x",
    ]
    result = classify_urls(make_urls_df(spark, held_out), rules(spark), classifier)
    assert collect_sorted_rows(result, "url", "verdict") == list(
        zip(held_out, ["block", "allow", "block"])
    )
    assert (
        classify_urls(
            make_urls_df(spark, []), rules(spark, RULES), classifier
        ).collect()
        == []
    )


def test_empty_or_single_class_training_data_gives_constant_model(spark):
    assert train_url_classifier(make_labelled_urls_df(spark, [])).prior == 0
    assert (
        train_url_classifier(make_labelled_urls_df(spark, [("http://a/", True)])).prior
        == 1
    )
