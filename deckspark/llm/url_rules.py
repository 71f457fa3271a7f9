"""Find the longest matching rule for a URL, scaling from a few rules to millions.

A rule matches its host and all subdomains when the URL path starts with the rule's path. Small rule
sets are inlined as a column expression. A rule table takes two joins: the first joins on host
suffixes to get the lengths of that host's rule paths, and the second joins on path prefixes of
those lengths to get the rules. A URL is therefore joined only to the rules it matches, no matter
how many rules its host has.
"""

import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    format_string,
    least,
    left,
    length,
    lit,
    min_by,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from deckspark.llm.corpus import create_literal_table
from deckspark.plans.joins import attach, join_sparse_lookup
from deckspark.plans.staging import (
    with_columns_evaluated_once,
    materialize_lookup,
    release,
)

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("block", "allow")
MAX_INLINE_RULES = 64

_URL_COLUMNS = ["host", "path"]
_RULE_COLUMNS = ["rule_host", "rule_path"]


class Rule(NamedTuple):
    """A ``verdict`` for a host and its subdomains, under a path prefix."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, text: str) -> "Rule":
        """Parse a rule from a host and optional path, such as ``example.org/en/``."""
        host, slash, rest = text.partition("/")
        return cls(verdict, host.encode().lower().decode(), slash + rest)


def lowercase_host(host: Column) -> Column:
    """Lowercase the ASCII letters in a host, leaving other characters unchanged."""
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame with ``RULE_SCHEMA`` from the given rules."""
    return create_literal_table(spark, rules, RULE_SCHEMA)


def read_rule_list(spark: SparkSession, path: str, verdict: str) -> DataFrame:
    """Read text files with one rule per line, like ``example.org/en/``, into ``RULE_SCHEMA`` rows.

    ``#`` comments are ignored, as is the leading IP address on hosts file lines.
    """
    line = regexp_replace("value", r"#.*|^\s*[\da-f.:]*[.:]\d*\s+(?=[^\s#])", "")
    entry = explode(regexp_extract_all(line, lit(r"\S+"), 0)).alias("entry")
    host, path_prefix = (
        regexp_extract("entry", "([^/]*)(.*)", group) for group in (1, 2)
    )
    entries = spark.read.text(path).select(entry)
    return entries.select(lit(verdict), lowercase_host(host), path_prefix).toDF(
        *Rule._fields
    )


def _match_rules_inline(rules: Sequence[Rule]) -> Column:
    branches = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        if rule.verdict not in VERDICTS:
            raise ValueError(f"{rule} neither allows nor blocks")
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        match_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        branches.append(
            when(host_matches & col("path").startswith(rule.path), match_struct)
        )
    return coalesce(*branches, lit(None).cast("struct<rule: string, verdict: string>"))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    verdict_error = raise_error(
        format_string("a rule for %s neither allows nor blocks", "host")
    )
    verdict = col("verdict")
    is_allow = when(verdict.isin(*VERDICTS), verdict == "allow").otherwise(
        verdict_error
    )
    keys = col("host").alias("rule_host"), coalesce("path", lit("")).alias("rule_path")
    deduplicated = (
        rules.dropna(subset="host")
        .groupBy(*keys)
        .agg(bool_and(is_allow).alias("allows"))
    )
    return materialize_lookup(deduplicated, 64 + octet_length(concat(*_RULE_COLUMNS)))


def _find_longest_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a lookup table of the longest matching rule (``fitting``) per matched ``host, path``."""
    rules = _deduplicate_rules(rules)
    path_lengths = collect_set(length("rule_path")).alias("lengths")
    row_bytes = 64 + octet_length("rule_host") + 4 * size("lengths")
    rule_hosts = materialize_lookup(
        rules.groupBy("rule_host").agg(path_lengths), row_bytes
    )
    max_labels = rule_hosts.agg(F.max(size(split("rule_host", r"\.")))).first()[0] or 1

    n_labels = least(size(split("host", r"\.")), lit(max_labels))
    exploded = urls.withColumn("labels", explode(sequence(lit(1), n_labels)))
    host_suffixes = exploded.select(
        *_URL_COLUMNS, expr("substring_index(host, '.', -labels) AS rule_host")
    )
    path_prefixes = (
        join_sparse_lookup(host_suffixes, rule_hosts, ["rule_host"], "inner")
        .select(*_URL_COLUMNS, "rule_host", explode("lengths").alias("length"))
        .filter(col("length") <= length("path"))
        .select(*_URL_COLUMNS, "rule_host", left("path", "length").alias("rule_path"))
    )
    rule = concat(*_RULE_COLUMNS).alias("rule")
    match_struct = struct(
        rule, when(col("allows"), "allow").otherwise("block").alias("verdict")
    )
    best_match = min_by(
        match_struct, struct(-length(rule), "allows", *_RULE_COLUMNS)
    ).alias("fitting")
    matches = (
        attach(path_prefixes, rules, _RULE_COLUMNS, "inner")
        .groupBy(_URL_COLUMNS)
        .agg(best_match)
    )
    match_lookup = materialize_lookup(
        matches, 128 + 2 * octet_length(concat(*_URL_COLUMNS))
    )
    release(rules, rule_hosts)
    return match_lookup


def with_matching_rule(df: DataFrame, rules: Iterable[Rule] | DataFrame) -> DataFrame:
    """Add a ``fitting`` struct with the ``rule`` and ``verdict`` matching each ``host, path``.

    The struct is null if no rule matches. The longest rule wins, with block rules winning ties. In
    a ``RULE_SCHEMA`` DataFrame, a null path is treated as empty, a null host matches nothing, and
    duplicates are ignored. A verdict other than ``allow`` or ``block`` raises an error.
    """
    if not isinstance(rules, DataFrame):
        rules = list(rules)
        if len(rules) <= MAX_INLINE_RULES:
            return with_columns_evaluated_once(df, fitting=_match_rules_inline(rules))
        rules = create_rule_table(df.sparkSession, rules)
    return join_sparse_lookup(
        df, _find_longest_matches(df.select(_URL_COLUMNS), rules), _URL_COLUMNS
    )
