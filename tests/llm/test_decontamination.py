"""Test benchmark decontamination against a brute-force sliding-window reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import regex

from deckspark.llm import decontamination, jobs, spaced_seeds
from deckspark.plans import staging
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_rows,
    read_test_table,
    parametrize_scales,
    with_conflicting_columns,
)
from tests.support import make_df, collect_row_counts

BENCHMARK_SCHEMA = "item_id bigint, text string"


def collect_leaks(flagged_df):
    return {
        row.doc_id: row.item_ids for row in flagged_df.filter("contaminated").collect()
    }


def reference_words(text):
    return regex.findall(r"\p{Han}|[^\W_\p{Han}]+", (text or "").lower())


def reference_passages(rows, items):
    """Yield the expected ``find_benchmark_passages`` rows.

    Checks every document-item alignment with at least one matching word.
    """
    inverted_index = defaultdict(list)
    for item_id, text in set(items):
        words = reference_words(text)
        for pos, word in enumerate(words):
            inverted_index[word].append((item_id, len(words), pos))
    for doc_id, text in set(rows):
        alignments = defaultdict(list)
        for pos, word in enumerate(reference_words(text)):
            for item_id, length, item_pos in inverted_index.get(word, ()):
                alignments[item_id, length, pos - item_pos].append(item_pos)
        for (item_id, length, offset), matches in alignments.items():
            width, covered = min(length, 13), set()
            for start in (
                range(length - width + 1) if 13 * len(matches) >= 11 * width else ()
            ):
                in_window = [pos for pos in matches if start <= pos < start + width]
                covered.update(in_window if 13 * len(in_window) >= 11 * width else ())
            if covered:
                span = min(covered) + offset, max(covered) + offset
                yield doc_id, *span, item_id, min(covered), len(covered), len(
                    covered
                ) / length


def reference_leaks(rows, items):
    item_ids_by_doc = defaultdict(set)
    for doc_id, _, _, item_id, *_ in reference_passages(rows, items):
        item_ids_by_doc[doc_id].add(item_id)
    return {
        doc_id: sorted(item_ids - {None})
        for doc_id, item_ids in item_ids_by_doc.items()
    }


@pytest.fixture
def join_rows(monkeypatch):
    """Record the output row count of each seed join."""
    original_join = decontamination._seed_hits
    row_counts = []

    def spy_seed_hits(*args):
        hits_df = original_join(*args)
        row_counts.append(hits_df.count())
        return hits_df

    monkeypatch.setattr(decontamination, "_seed_hits", spy_seed_hits)
    return row_counts


@pytest.mark.parametrize("benchmark_is_large", [False, True])
def test_tolerates_two_substitutions_but_not_three(
    spark, monkeypatch, benchmark_is_large
):
    if benchmark_is_large:
        monkeypatch.setattr(staging, "LARGEST_BROADCAST_BYTES", 0)
        monkeypatch.setattr(spaced_seeds, "LARGEST_SIEVE_BITS", 6)
    item = generate_random_words("item", 40)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = []
    for doc_id, positions in enumerate(substitutions):
        window = item[doc_id % 28 :][:13]
        edited = [
            "other" if pos in positions else word for pos, word in enumerate(window)
        ]
        words = (
            generate_random_words(doc_id, doc_id % 3)
            + edited
            + generate_random_words(0, doc_id % 2)
        )
        rows.append((doc_id, " ".join(words)))
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(7, " ".join(item))])
    leaks = collect_leaks(
        decontamination.flag_contamination(make_documents_df(spark, rows), benchmark_df)
    )
    assert leaks == {
        doc_id: [7]
        for doc_id, positions in enumerate(substitutions)
        if len(positions) <= 2
    }


def test_ignores_case_and_punctuation_and_matches_short_items(spark):
    items = [
        (1, "Où est l'été, mon très cher ami?"),
        (2, "short but still told"),
        (3, None),
    ]
    rows = [
        (1, "Voilà: «OÙ EST L’ÉTÉ\nmon très — cher ami»"),
        (2, "où est l été mon très cher voisin"),
        (3, "où est l hiver mon très cher voisin"),
        (4, "It is short, but still told."),
        (5, "short but never told"),
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    overlaps_df = decontamination.find_benchmark_overlaps(
        make_documents_df(spark, rows), benchmark_df
    )
    assert set(collect_row_counts(overlaps_df)) == {
        (1, 1, 1, 0),
        (1, 5, 1, 4),
        (2, 0, 1, 0),
        (4, 2, 2, 0),
    }


def test_detects_overlaps_at_text_boundaries_and_in_unspaced_scripts(spark):
    item = generate_random_words("item", 13)
    # Synthetic questions in Chinese and Thai.
    chinese = "小明有五个苹果，他吃了两个，请问他还剩下几个苹果？"
    thai = "แมวสีดำนอนอยู่บนโต๊ะในห้องครัวหรือไม่"
    rows = [
        (1, " ".join(generate_random_words(1, 5) + item[:12])),
        (2, " ".join(item[2:] + generate_random_words(2, 5))),
        (3, " ".join(item[1:12])),
        (4, " ".join(item[:10])),
        (5, f"今天的作业是{chinese}请回答"),
        (6, chinese.replace("五", "六").replace("两", "三").replace("，", ",")),
        (7, "小明有五个苹果，他很高兴。"),
        (8, f"คำถาม{thai}ตอบ"),
    ]
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(1, " ".join(item)), (2, chinese), (3, thai)]
    )
    leaks = collect_leaks(
        decontamination.flag_contamination(make_documents_df(spark, rows), benchmark_df)
    )
    assert leaks == {1: [1], 2: [1], 3: [1], 5: [2], 6: [2], 8: [3]}


@pytest.mark.parametrize("most_sharing", [0, 2, 10**9])
def test_matches_reference_for_all_item_lengths(spark, monkeypatch, most_sharing):
    monkeypatch.setattr(decontamination, "MOST_SHARING_A_SEED", most_sharing)
    rng = random.Random(0)
    prefix = generate_random_words("opening", 12, 40)
    items = [
        (prefix[: n % 13] + generate_random_words(n, 25, 40))[: 1 + n % 24]
        for n in range(96)
    ]
    texts = []
    for n in range(300):
        item = rng.choice(items)
        edited = [f"x{n}" if rng.random() < 0.12 else word for word in item]
        trimmed = edited[
            rng.choice([0, 0, 1, 2]) : len(item) - rng.choice([0, 0, 1, 2])
        ]
        texts.append(
            generate_random_words(-n, rng.choice([0, 6]), 40)
            + trimmed
            + ["end"] * rng.choice([0, 3])
        )
    rows, items = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    input_dfs = make_documents_df(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    passages_df = decontamination.find_benchmark_passages(*input_dfs)
    assert collect_row_counts(passages_df) == Counter(reference_passages(rows, items))
    assert collect_leaks(
        decontamination.flag_contamination(*input_dfs)
    ) == reference_leaks(rows, items)


@pytest.mark.parametrize("shared_words", [8, 10])
def test_shared_prefix_does_not_cause_join_explosion(spark, join_rows, shared_words):
    prefix = generate_random_words("opening", shared_words)
    items = [(n, " ".join(prefix + generate_random_words(n, 20))) for n in range(1000)]
    rows = [
        (n, " ".join(prefix + generate_random_words(n if n < 5 else f"own {n}", 20)))
        for n in range(1000)
    ]
    input_dfs = make_documents_df(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    assert collect_leaks(decontamination.flag_contamination(*input_dfs)) == {
        n: [n] for n in range(5)
    }
    assert join_rows[0] <= len(items) + len(rows)


def test_leaked_shared_prefix_is_verified_once_for_all_items(spark, join_rows):
    prefix = generate_random_words("opening", 14)
    docs_df = make_documents_df(
        spark,
        [
            (n, " ".join(prefix + generate_random_words(f"own {n}", 9)))
            for n in range(20)
        ],
    )
    for num_items in 20, 200:
        items = [
            (n, " ".join(prefix + generate_random_words(n, 9)))
            for n in range(num_items)
        ]
        leaks = collect_leaks(
            decontamination.flag_contamination(
                docs_df, make_df(spark, BENCHMARK_SCHEMA, items)
            )
        )
        assert leaks == dict.fromkeys(range(20), list(range(num_items)))
    assert join_rows[0] == join_rows[1]


def test_exposure_reports_all_items_including_uncheckable_ones(spark):
    long_text, medium_text = (
        " ".join(generate_random_words(count, count)) for count in (20, 9)
    )
    items = [
        (1, long_text),
        (1, long_text),
        (2, medium_text),
        (3, "Yes."),
        (4, "?!"),
        (5, None),
        (None, medium_text),
    ]
    rows = [(1, f"yes {long_text}"), (2, "oh yes"), (2, "oh yes"), (3, None)]
    input_dfs = make_documents_df(spark, rows, clashing=True), with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert set(
        collect_row_counts(decontamination.compute_item_exposure(*input_dfs))
    ) == {
        (1, True, 20, 13, 11, 1),
        (2, True, 9, 9, 8, 0),
        (3, True, 1, 1, 1, 2),
        (4, False, 0, 0, 0, 0),
        (5, False, 0, 0, 0, 0),
        (None, True, 9, 9, 8, 0),
    }


def test_merges_hits_into_one_span_per_passage(spark):
    item = generate_random_words("item", 40)
    short_item = generate_random_words("short", 8)
    filler = generate_random_words("filler", 5)
    edited = ["other" if pos in (0, 17, 18) else word for pos, word in enumerate(item)]
    texts = {
        1: filler + edited + filler,
        2: item[10:30] + filler + item[10:30],
        3: filler + short_item,
        # The last word also aligns, but no window containing it meets the match threshold.
        4: item[:20] + filler + item[25:26],
        5: item[:10] + filler,
    }
    rows = [
        (n, " ".join(words)) for n, words in texts.items()
    ] * 2 + make_edge_case_rows()
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(7, " ".join(item)), (8, " ".join(short_item)), (9, None)],
    )
    spans_df = decontamination.find_benchmark_passages(
        make_documents_df(spark, rows, clashing=True), benchmark_df
    )
    assert collect_row_counts(spans_df) == {
        (1, 6, 44, 7, 1, 37, 37 / 40): 1,
        (2, 0, 19, 7, 10, 20, 0.5): 1,
        (2, 25, 44, 7, 10, 20, 0.5): 1,
        (3, 5, 12, 8, 0, 8, 1.0): 1,
        (4, 0, 19, 7, 0, 20, 0.5): 1,
    }


def test_edge_case_rows_are_flagged_independently(spark):
    item = " ".join(generate_random_words("item", 20))
    contaminated_rows = [
        (None, item, "en"),
        (9007, item, "en"),
        (1, "filler " * 100_000 + item, "en"),
    ]
    docs_df = make_documents_df(
        spark, make_edge_case_rows() + contaminated_rows * 2, clashing=True
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, [(None, item)] * 2)
    )
    flagged_df = decontamination.flag_contamination(docs_df, benchmark_df)
    assert collect_row_counts(flagged_df, "contaminated") == {
        (True,): 6,
        (False,): len(make_edge_case_rows()),
    }
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert collect_row_counts(clean_df) == collect_row_counts(
        make_documents_df(spark, make_edge_case_rows(), clashing=True)
    )


def test_empty_inputs_drop_no_rows(spark):
    single_row = [(1, " ".join(generate_random_words(1, 20)))]
    for rows, items in (single_row, []), ([], single_row):
        benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
        clean_df = decontamination.drop_contaminated(
            make_documents_df(spark, rows), benchmark_df
        )
        assert clean_df.count() == len(rows)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        spaced_seeds.SpacedSeeds(masks=("1111111",))


@parametrize_scales
def test_leaks_match_reference_on_sample_data(spark, data_folders, scale):
    data_dir = data_folders[scale]
    rows = [
        (row["doc_id"], row["text"]) for row in read_test_table(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_test_table(data_dir, "benchmark")
    ]
    expected = reference_leaks(rows, items)
    assert expected and collect_leaks(jobs.benchmark_leaks(spark, data_dir)) == expected
