"""Test periodic run detection against a brute-force search of every period and position.

All texts in this module are synthetic.
"""

import random
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from deckspark.llm import jobs, periodic_runs
from deckspark.llm.periodic_runs import collapse_runs, find_runs, summarize_runs
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_rows,
    read_test_table,
    parametrize_scales,
    split_words,
)
from tests.support import collect_row_counts


def reference_runs(words, min_repeats=4, fewest=6):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.r_[True, word_ids[period:] != word_ids[:-period], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(fewest, min_repeats * period)):
            min_period_by_span.setdefault((int(boundaries[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_digests(words):
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(
            sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


def generate_nested_repeats(rng, alphabet, depth):
    """Generate nested repeats, some just below the repeat threshold and some with a substitution."""
    if not depth:
        return rng.choices(alphabet, k=rng.randrange(1, 5))
    unit = [
        w
        for _ in range(rng.randrange(1, 3))
        for w in generate_nested_repeats(rng, alphabet, depth - 1)
    ]
    words = (unit * 6)[
        : rng.choice([4 * len(unit) - 1, 4 * len(unit), rng.randrange(1, 300)])
    ]
    if rng.random() < 0.3:
        words[rng.randrange(len(words))] = rng.choice(alphabet)
    return words + rng.choices(alphabet, k=rng.randrange(3))


def find_word_runs(words):
    symbols = np.append(np.unique(words, return_inverse=True)[1], -1)
    return list(map(tuple, find_runs(symbols, np.array([len(symbols)])).tolist()))


@pytest.mark.parametrize("first_scale", [1, 2, 8])
def test_nested_and_imperfect_repeats_match_reference(monkeypatch, first_scale):
    monkeypatch.setattr(periodic_runs, "FIRST_SCALE", first_scale)
    rng = random.Random(first_scale)
    for trial in range(600):
        words = generate_nested_repeats(rng, "abcdef"[: 2 + trial % 5], 1 + trial % 4)
        assert find_word_runs(words) == reference_runs(words, fewest=0)


def test_detects_every_period_at_four_full_repeats_but_not_fewer():
    for period in [*range(2, 140), 255, 256, 257, 1024, 1025]:
        for unit in generate_random_words(period, period), ["a"] * (period - 1) + ["b"]:
            assert (1, 4 * period, period) in find_word_runs(["x", *unit * 4, "y"])
            assert period not in [run[2] for run in find_word_runs((unit * 4)[1:])]


def test_synchronizing_positions_stay_sparse_in_highly_periodic_regions(monkeypatch):
    original_select = periodic_runs.synchronising_places
    densities = []

    def spy_select(hashes, periodic, scale):
        positions = original_select(hashes, periodic, scale)
        densities.append(len(positions) * scale / len(hashes))
        return positions

    monkeypatch.setattr(periodic_runs, "synchronising_places", spy_select)
    assert (
        len(
            find_word_runs(
                (["ha"] * 5000 + ["ho", "hum"] * 5000 + generate_random_words(0, 5000))
                * 4
            )
        )
        == 9
    )
    assert max(densities) < 8


def test_digests_match_reference(spark):
    rng = random.Random(0)
    texts = [
        rng.choice(" \n").join(generate_nested_repeats(rng, "abé", n % 4))
        for n in range(400)
    ]
    rows = [
        *enumerate(texts),
        *[(500, "a a a")] * 5,
        *(row[:2] for row in make_edge_case_rows()),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True).withColumn(
        "runs", lit("clashing")
    )
    result_df = summarize_runs(collapse_runs(docs_df, keep_spacing=False))
    assert collect_row_counts(result_df) == Counter(
        (n, *reference_digests(split_words(text))) for n, text in rows
    )


def test_collapse_preserves_other_whitespace_and_columns(spark):
    cases = {
        " Go!\n\nbuy  now\nbuy now\tbuy now buy now buy\n\nBye \n": " Go!\n\nbuy  now\n\nBye \n",
        "no no no no no": "no no no no no",
        "no no no no no no": "no",
    }
    rows = [*((n, text, "en") for n, text in enumerate(cases)), *make_edge_case_rows()]
    result_df = collapse_runs(make_documents_df(spark, rows, clashing=True))
    expected = Counter((n, cases.get(text, text), "kept") for n, text, _ in rows)
    assert collect_row_counts(result_df, "doc_id", "text", "kept") == expected
    assert collapse_runs(make_documents_df(spark, [])).count() == 0


def test_accepts_higher_thresholds_but_rejects_fewer_than_four_repeats(spark):
    docs_df = make_documents_df(spark, [(1, "a b " * 4 + "c " * 9 + "d e " * 5)])
    assert collapse_runs(docs_df, repeats=5, fewest_words=10).first().runs == [
        (17, 10, 2)
    ]
    with pytest.raises(ValueError, match="could be missed"):
        collapse_runs(docs_df, repeats=3)


@parametrize_scales
def test_runs_match_reference_on_sample_data(spark, data_folders, scale):
    rows = read_test_table(data_folders[scale], "documents")
    result_rows = jobs.collapse_repetitions(spark, data_folders[scale]).collect()
    expected = {row["doc_id"]: reference_runs(split_words(row["text"])) for row in rows}
    assert {row.doc_id: row.runs for row in result_rows} == expected
