"""Test rule matching against a Python reference and the classifier on held-out URLs. All URLs are synthetic."""

import random
import re
import string

import pytest

from seamline.llm import queries
from seamline.llm.urls import RULE_SCHEMA, UrlModel, classify_urls, train_url_model
from tests.llm.support import (
    make_words,
    uses_python_execution,
    count_shuffles,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BLOCK_ALL_MODEL = UrlModel(3.0, (0.0,))

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "https://a.com",
    "https://a.com?x=/en/",
    "HTTP://WWW.Example.COM/en/Page#top",
    "http://m.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://user@x.example.com/en/?next=http://a.net/es/",
    "http://ÄÖ.İ.net/fr/😀\n",
    "http://net/es/",
    "http://a.net./es/",
    "http://a.org/" + "long/" * 50_000,
]


def expected_url_decision(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(ASCII_LOWERCASE_TABLE)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "block")
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_rules_handle_edge_cases_and_duplicate_rows(settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rules = [
        *queries.URL_RULES,
        ("net", "/fr/", "allow"),
        ("notexample.com", "", "block"),
    ]
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, "http://a.com/"),
        (None, "http://a.com/"),
    ]
    rules_df = frame([*rules, (None, "/", "block"), ("org", "/", None)], RULE_SCHEMA)
    classified_df = classify_urls(
        with_conflicting_columns(frame(rows, PAGES)), rules_df, BLOCK_ALL_MODEL
    )
    expected = [(page_id, *expected_url_decision(url, rules)) for page_id, url in rows]
    assert_rows_equal(
        classified_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert not uses_python_execution(classified_df) and (
        broadcast_limit == "-1" or count_shuffles(classified_df) == 0
    )


def test_classifier_accuracy_on_held_out_urls():
    rng = random.Random(6)
    topics = {
        "block": ["casino", "pills", "warez"],
        "allow": ["library", "science", "recipes"],
    }

    def make_example(seed):
        verdict, (name, page) = rng.choice(list(topics)), make_words(seed, 2)
        template = rng.choice(
            [
                "https://{topic}{name}.example/{page}",
                "http://{name}.example/{page}-{topic}/1",
            ]
        )
        return (
            template.format(topic=rng.choice(topics[verdict]), name=name, page=page),
            verdict,
        )

    examples = [make_example(seed) for seed in range(900)]
    train_df = frame(
        [*examples[:600], (None, "allow"), ("http://a.example/", None)], LABELLED
    )
    model = train_url_model(train_df, most_examples=400)
    classified_df = classify_urls(
        frame(examples[600:], "url string, truth string"), frame([], RULE_SCHEMA), model
    )
    assert classified_df.selectExpr("avg(int(verdict = truth))").first()[0] > 0.97


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), (["allow"], "allow"), (["block"], "block")]
)
def test_single_class_training_and_empty_tables(labels, verdict):
    model = train_url_model(
        frame([("http://a.example/", label) for label in labels], LABELLED)
    )
    assert (
        classify_urls(
            frame([(1, "http://b.example/")], PAGES), frame([], RULE_SCHEMA), model
        )
        .first()
        .verdict
        == verdict
    )
    assert (
        classify_urls(frame([], PAGES), frame([], RULE_SCHEMA), model).collect() == []
    )


def test_page_verdicts_query_on_sample_data(spark, sample_data):
    classified_df = queries.page_verdicts(spark, sample_data)
    expected = [
        (row["page_id"], *expected_url_decision(row["url"], queries.URL_RULES))
        for row in read_table_rows(sample_data, "pages")
    ]
    assert_rows_equal(
        classified_df.selectExpr(
            "page_id", "host", "path", "rule", "if(rule IS NULL, 'block', verdict)"
        ),
        expected,
    )
    assert_rows_equal(
        classified_df.filter("rule IS NULL").select("verdict").distinct(),
        [("allow",), ("block",)],
    )
