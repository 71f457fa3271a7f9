"""Allowing or blocking addresses by rules, and where none fits by a logistic regression.

The model sees hashed character n-grams of the host and of the path. MLlib fits it; applying it
is a column expression, which needs no shuffle and no Python.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from deckspark.llm.url_rules import Rule, lowercase_host, with_matching_rule
from deckspark.plans.staging import with_columns_evaluated_once

NGRAM_SIZES = (3, 4, 5)
NUM_BUCKETS = 2**16
MAX_TRAINING_URLS = 100_000


@dataclass(frozen=True)
class UrlModel:
    """The log odds of blocking: an ``intercept``, plus the ``weights`` of the n-grams' buckets."""

    weights: tuple[float, ...]
    intercept: float


def extract_host_and_path(url: Column) -> dict[str, Column]:
    """The host after the first ``://`` with A-Z lowered, and the path; without it, both empty."""
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return {"host": lowercase_host(host), "path": path}


def _ngram_hashes() -> Column:
    def grams(part: str, size: int) -> Column:
        marked = concat(lit("^"), part, lit("$"))
        found = regexp_extract_all(marked, lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return transform(found, lambda gram: xxhash64(lit(part), gram))

    return concat(
        *(grams(part, size) for part in ("host", "path") for size in NGRAM_SIZES)
    )


def train_url_model(
    labelled: DataFrame,
    buckets: int = NUM_BUCKETS,
    most_urls: int = MAX_TRAINING_URLS,
    penalty: float = 0.001,
    blocked_share: float | None = None,
) -> UrlModel:
    """Fit the model to a table of ``url`` and a boolean ``blocked``.

    Rows without a label are left out and repeated rows count once. Of more than ``most_urls``
    rows, that many are chosen by their hash. Without examples of both kinds, all addresses get
    the same odds, which for an empty table are even. Labels are seldom a fair sample of a crawl:
    given the ``blocked_share`` to be expected there, a fitted model's odds are shifted to it.
    """
    rows = labelled.select("url", col("blocked").cast("double").alias("label"))
    rows = rows.filter(col("label").isNotNull()).distinct()
    chosen = rows.orderBy(xxhash64("url", "label"), "url", "label").limit(most_urls)
    grams = chosen.withColumns(extract_host_and_path(col("url"))).withColumn(
        "grams", _ngram_hashes()
    )
    hashing = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=buckets, binary=True
    )
    examples = hashing.transform(grams).select("label", "features").cache()
    try:
        total, blocked = examples.agg(count("*"), count_if(col("label") == 1)).first()
        if blocked in (0, total):
            return UrlModel((0.0,), log((blocked + 1) / (total - blocked + 1)))
        regression = LogisticRegression(
            regParam=penalty, standardization=False, tol=1e-4
        )
        fitted = regression.fit(examples)
        share = blocked_share or blocked / total
        shift = log(share / (1 - share)) - log(blocked / (total - blocked))
        return UrlModel(
            tuple(fitted.coefficients.toArray().tolist()), fitted.intercept + shift
        )
    finally:
        examples.unpersist()


def _block_probability(model: UrlModel) -> Column:
    weights = split(lit(" ".join(map(repr, model.weights))), " ").cast("array<double>")
    # For a long, SQL's hash is the very function by which HashingTF chose its bucket.
    buckets = transform(
        _ngram_hashes(), lambda gram: pmod(F.hash(gram), len(model.weights))
    )
    log_odds = aggregate(
        array_distinct(buckets),
        lit(model.intercept),
        lambda total, bucket: total + weights[bucket],
    )
    return 1 / (1 + exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to each ``url``.

    The longest of the ``rules`` that fit decides, and of equally long ones a blocking one. Else
    the verdict is ``block`` if the probability exceeds ``threshold``, and ``allow`` if not. A
    null or schemeless address is judged by its empty host and path, and a long one by all of it.
    Every row stays, columns that have the added names are replaced, and an empty table gives no
    rows. Long lists of rules are best given as a table; see ``with_fitting_rule``.
    """
    added = ["host", "path", "rule", "verdict", "block_probability"]
    rows = pages.drop(*added).select(struct("*").alias("row"))
    rows = with_columns_evaluated_once(rows, **extract_host_and_path(col("row.url")))
    rows = with_matching_rule(rows, rules)
    rows = with_columns_evaluated_once(
        rows, block_probability=_block_probability(model)
    )
    learned = when(col("block_probability") > threshold, "block").otherwise("allow")
    verdict = coalesce("fitting.verdict", learned).alias("verdict")
    return rows.select(
        "row.*", "host", "path", "fitting.rule", verdict, "block_probability"
    )


def cross_validate_url_model(labelled: DataFrame, folds: int = 5) -> DataFrame:
    """The ``precision`` and ``recall`` of blocking at each ``threshold``, on unseen hosts.

    The hosts of ``url, blocked`` are dealt into ``folds``, and each fold is judged by a model of
    the others. Rows count as for ``train_url_model``; a share of nothing is null.
    """
    rows = labelled.select("url", "blocked").dropna(subset="blocked").distinct()
    fold = pmod(xxhash64(extract_host_and_path(col("url"))["host"]), folds)
    parts = (
        classify_urls(
            rows.filter(fold == number), train_url_model(rows.filter(fold != number))
        )
        for number in range(folds)
    )
    thresholds = explode(lit([tenths / 10 for tenths in range(1, 10)]))
    judged = reduce(DataFrame.union, parts).withColumn("threshold", thresholds)
    blocks = col("block_probability") > col("threshold")
    unwanted = col("blocked")
    caught = count_if(blocks & unwanted)
    return judged.groupBy("threshold").agg(
        count("*").alias("n_urls"),
        try_divide(caught, count_if(blocks)).alias("precision"),
        try_divide(caught, count_if(unwanted)).alias("recall"),
    )
