"""Test the URL allow/block rules and the URL classifier. All URLs here are synthetic."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from deckspark import cli
from deckspark.llm import jobs, url_rules
from deckspark.llm.corpus import TABLE_SCHEMAS
from deckspark.llm.url_filter import UrlModel, classify_urls, train_url_model
from deckspark.llm.url_labels import ASSUMED_BLOCKED_SHARE, load_seed_labels
from deckspark.llm.url_rules import Rule
from deckspark.plans import staging
from deckspark.sources.tables import open_table
from tests.llm.support import (
    read_test_table,
    parametrize_scales,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_df, collect_row_counts

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "example.com", "/de/"),
]


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs, blocked only for "casino" in the host or "pills" in the path."""
    rng = random.Random(seed)
    for _ in range(count):
        host_word, path_word = rng.choices(["casino", "pills", "garden", "news"], k=2)
        noise = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(3)
        ]
        url = f"https://{noise[0]}{host_word}{noise[1]}.example/{path_word}-{noise[2]}"
        yield url, host_word == "casino" or path_word == "pills"


def reference_host_and_path(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (match[1].encode().lower().decode(), match[2]) if match else ("", "")


def reference_rule_match(url, rules):
    host, path = reference_host_and_path(url)
    matching = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    ranked = sorted(
        matching, key=lambda r: (-len(r.host + r.path), r.verdict == "allow", r)
    )
    return (
        (ranked[0].host + ranked[0].path, ranked[0].verdict) if ranked else (None, None)
    )


def murmur3(value):
    """Return the signed 32-bit MurmurHash3 of a 64-bit integer, using Spark's seed."""

    def rotate_left(bits, distance):
        return (bits % 2**32 << distance | bits % 2**32 >> 32 - distance) % 2**32

    state = 42
    for block in value % 2**32, value >> 32:
        mixed = rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593
        state = (rotate_left(state ^ mixed, 13) * 5 + 0xE6546B64) % 2**32
    state ^= 8
    for shift, factor in (16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >> 31)


def reference_probability(url, model):
    buckets = set()
    for component, text in zip(("host", "path"), reference_host_and_path(url)):
        padded, seed = f"^{text}$", xxhash.xxh64_intdigest(component.encode(), 42)
        for size in 3, 4, 5:
            ngrams = (
                padded[i : i + size].encode() for i in range(len(padded) - size + 1)
            )
            hashes = (murmur3(xxhash.xxh64_intdigest(ngram, seed)) for ngram in ngrams)
            buckets.update(value % len(model.weights) for value in hashes)
    return 1 / (
        1
        + math.exp(-model.intercept - sum(model.weights[bucket] for bucket in buckets))
    )


@pytest.fixture(scope="module")
def starting_model(spark):
    return train_url_model(load_seed_labels(spark), blocked_share=ASSUMED_BLOCKED_SHARE)


def test_probabilities_match_reference_scorer(spark, starting_model):
    urls = [url for url, _ in generate_labelled_urls(2, 50)] + [
        None,
        "",
        "x://É🎲.Example/🎲\na",
        "://a",
    ]
    classified_df = classify_urls(
        make_df(spark, "url string", zip(urls)), starting_model
    )
    expected = {url: reference_probability(url, starting_model) for url in urls}
    assert dict(
        list(collect_row_counts(classified_df, "url", "block_probability"))
    ) == pytest.approx(expected)


def test_seed_model_generalizes_to_held_out_hosts(spark, tmp_path):
    scores = jobs.url_model_scores(spark, str(tmp_path)).sort("threshold").collect()
    assert {row.n_urls for row in scores} == {load_seed_labels(spark).count()}
    assert [row.recall for row in scores] == sorted(
        (row.recall for row in scores), reverse=True
    )
    assert (
        scores[4].threshold == 0.5
        and scores[4].precision >= 0.8
        and scores[4].recall >= 0.6
    )


@parametrize_scales
def test_sample_pages_are_classified_by_rules_with_model_fallback(
    spark, data_folders, starting_model, scale
):
    rules = [*RULES[:3], Rule("allow", "org", "/fr/")]
    expected = Counter()
    for page in read_test_table(data_folders[scale], "pages"):
        rule, rule_verdict = reference_rule_match(page["url"], rules)
        model_verdict = ("allow", "block")[
            reference_probability(page["url"], starting_model) > 0.5
        ]
        expected[
            page["page_id"],
            *reference_host_and_path(page["url"]),
            rule,
            rule_verdict or model_verdict,
        ] += 1
    classified_df = jobs.example_url_policy(spark, data_folders[scale])
    assert collect_row_counts(classified_df.drop("block_probability")) == expected


@pytest.mark.parametrize("count, broadcast_bytes", [(40, 0), (150, 0), (150, 2**25)])
def test_inline_and_joined_rules_match_brute_force(
    spark, monkeypatch, count, broadcast_bytes
):
    monkeypatch.setattr(staging, "LARGEST_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(count)

    def generate_host_and_path(max_size):
        labels = rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_size))
        return ".".join(labels), "".join(
            ["/", *rng.choices("/a🎲", k=5)][: rng.randint(0, max_size)]
        )

    rules = [
        Rule(rng.choice(url_rules.VERDICTS), *generate_host_and_path(3))
        for _ in range(count)
    ]
    urls = ["://" + "".join(generate_host_and_path(5)) for _ in range(400)] + [
        None,
        f"://{'a.' * 50_000}b/a",
    ]
    pages_df = with_conflicting_columns(make_df(spark, "url string", zip(urls)))
    actual = collect_row_counts(
        classify_urls(pages_df, UrlModel((0.0,), -1.0), rules), "url", "rule", "verdict"
    )
    expected_matches = ((url, *reference_rule_match(url, rules)) for url in urls)
    assert actual == Counter(
        (url, rule, verdict or "allow") for url, rule, verdict in expected_matches
    )


def test_handles_large_rule_table_with_skewed_host(spark):
    host_expr = "if(id % 2 = 0, 'forum.example', concat('site', id, '.example'))"
    path_expr = "if(id % 2 = 0, concat('/user/', id, '/'), NULL)"
    rules_df = spark.range(200_000).selectExpr(
        "'block' verdict", f"{host_expr} host", f"{path_expr} path"
    )
    url_expr = f"concat('http://www.', {host_expr}, '/user/', id, '/posts') url"
    pages_df = spark.range(150_000, 250_000).selectExpr("id", url_expr)
    classified_df = classify_urls(pages_df, UrlModel((0.0,), -1.0), rules_df)
    expected_expr = f"if(id < 200000, concat_ws('', {host_expr}, {path_expr}), NULL)"
    assert collect_row_counts(
        classified_df.selectExpr(f"rule <=> {expected_expr}", "verdict")
    ) == {
        (True, "block"): 50_000,
        (True, "allow"): 50_000,
    }


def test_reads_rule_lists_and_rejects_invalid_verdict(spark, tmp_path):
    lines = [
        "# remark",
        "",
        "A.example/En/ # why",
        "0.0.0.0 b.example c.example",
        "10.0.0.1 # ip",
    ]
    (tmp_path / "list.txt").write_text("\n".join(lines))
    rules_df = url_rules.read_rule_list(spark, str(tmp_path), "maybe")
    expected = {
        ("a.example", "/En/"),
        ("b.example", ""),
        ("c.example", ""),
        ("10.0.0.1", ""),
    }
    assert set(collect_row_counts(rules_df, "host", "path")) == expected
    pages_df = make_df(spark, "url string", [("http://b.example/",)])
    with pytest.raises(Exception, match="neither allows nor blocks"):
        classify_urls(pages_df, UrlModel((0.0,), -1.0), rules_df)
    assert (
        classify_urls(pages_df, UrlModel((0.0,), -1.0), rules_df.limit(0)).first().rule
        is None
    )


def test_model_learns_separate_host_and_path_features_from_capped_sample(spark):
    rows = [
        *generate_labelled_urls(0, 2000),
        (None, True),
        ("https://a.example/", None),
    ]
    model = train_url_model(
        with_conflicting_columns(make_df(spark, LABELLED_URL_SCHEMA, rows)),
        most_urls=800,
    )
    classified_df = classify_urls(
        make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1, 500)), model
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 495
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_longest_matching_rule_overrides_model(spark):
    long_path = "/en/" + "x" * 100_000
    expected = [
        (
            "http://A.Example.NET/en/1?/de/#x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, "allow"),
        ("x://ÉXAMPLE.inet/a\nb://c", "Éxample.inet", "/a\nb://c", None, "allow"),
        ("://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *((url, "", "", None, "allow") for url in (None, "", "example.net/en/")),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", [row[:1] for row in expected] * 2)
    )
    classified_df = classify_urls(pages_df, UrlModel((0.0,), -1.0), RULES)
    assert collect_row_counts(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == dict.fromkeys(expected, 2)


@pytest.mark.parametrize(
    "rows, verdict", [([], "allow"), ([("http://a.example/", True)], "block")]
)
def test_empty_or_single_class_labels_give_constant_verdict(spark, rows, verdict):
    model = train_url_model(make_df(spark, LABELLED_URL_SCHEMA, rows))
    pages_df = make_df(spark, "url string", [("http://b.example/",)])
    assert classify_urls(pages_df, model).first().verdict == verdict
    assert classify_urls(pages_df.limit(0), model).count() == 0


def test_cli_accepts_rules_and_label_table(spark, tmp_path):
    pages = [(1, "http://a.example/en/1", ""), (2, "http://a.example/de/2", "")]
    for name, rows in ("pages", pages), ("url_labels", []):
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )
    (tmp_path / "list.txt").write_text("example/\n")
    rule_args = [
        "--block-lists",
        str(tmp_path / "list.txt"),
        "--allow",
        "A.example/en/",
    ]
    cli.main(
        ["filter_urls", str(tmp_path), str(tmp_path), *rule_args], cli.jobs_in(jobs)
    )
    classified_df = open_table(spark, str(tmp_path / "results" / "filter_urls")).read()
    assert set(collect_row_counts(classified_df, "page_id", "verdict")) == {
        (1, "allow"),
        (2, "block"),
    }
