"""Test deduplication of repeated line runs against a brute-force pairwise reference."""

import random
from collections import Counter, defaultdict

import pytest

from deckspark.llm import jobs
from deckspark.llm.line_dedup import remove_repeated_runs, find_repeated_runs
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_test_table,
    parametrize_scales,
    split_words,
)
from tests.support import collect_row_counts


def reference_line_dedup(rows, min_lines=3, min_words=50):
    occurrences, result = defaultdict(list), Counter()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        line_numbers = [
            line_number for line_number, line in enumerate(lines) if split_words(line)
        ]
        nonblank_lines, deleted = [
            lines[line_number] for line_number in line_numbers
        ], set()
        for start, line in enumerate(nonblank_lines):
            for source_lines, source_start in occurrences[line]:
                pairs = [
                    *zip(nonblank_lines[start:], source_lines[source_start:]),
                    (0, 1),
                ]
                length = next(offset for offset, (a, b) in enumerate(pairs) if a != b)
                word_count = len(
                    split_words(" ".join(nonblank_lines[start : start + length]))
                )
                if length >= min_lines or word_count >= min_words:
                    deleted.update(
                        range(
                            line_numbers[start],
                            [*line_numbers, len(lines)][start + length],
                        )
                    )
            occurrences[line].append((nonblank_lines, start))
        remaining_lines = (
            line for line_number, line in enumerate(lines) if line_number not in deleted
        )
        result[doc_id, "\n".join(remaining_lines), len(deleted)] += 1
    return result


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 12), (1, 50)])
def test_removes_only_later_duplicate_runs_among_frequent_lines(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        *(generate_prose(n, rng.choice([1, 2, 3, 7, 30])) for n in range(12)),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(14)))) for n in range(150)
    ]
    result_df = remove_repeated_runs(
        make_documents_df(spark, rows), min_lines, min_words, count_as="n"
    )
    assert collect_row_counts(result_df, "doc_id", "text", "n") == reference_line_dedup(
        rows, min_lines, min_words
    )


def test_removes_long_duplicate_line_and_reports_source_but_keeps_boilerplate(spark):
    passage = generate_prose("passage", 51)
    rows = [
        (5, f"Home\n{passage}\nfirst"),
        (8, f"second\n{passage}\nHome"),
        (9, passage),
    ]
    docs_df = make_documents_df(spark, rows)
    spans = collect_row_counts(
        find_repeated_runs(docs_df),
        "doc_id",
        "first_line",
        "last_line",
        "source_doc_id",
    )
    assert set(spans) == {(8, 1, 1, 5), (9, 0, 0, 5)}
    remaining_rows = collect_row_counts(
        remove_repeated_runs(docs_df, drop_emptied=True), "doc_id", "text"
    )
    assert set(remaining_rows) == {rows[0], (8, "second\nHome")}


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    result_df = remove_repeated_runs(docs_df, drop_emptied=True)
    assert result_df.columns == docs_df.columns and collect_row_counts(
        result_df
    ) == collect_row_counts(docs_df)


def test_null_ids_sort_last_and_duplicate_ids_keep_run_once(spark):
    rows = [(None, "a\nb\nc\nnull"), (1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")]
    texts = [
        text
        for (text,) in collect_row_counts(
            remove_repeated_runs(make_documents_df(spark, rows)), "text"
        )
    ]
    assert sorted(texts) in (["a\nb\nc\nx", "null", "y"], ["a\nb\nc\ny", "null", "x"])


def test_deduplicates_line_repeated_throughout_long_document(spark):
    result_df = remove_repeated_runs(
        make_documents_df(spark, [(1, "again\n" * 50_000)])
    )
    assert collect_row_counts(result_df, "text") == {("again",): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(make_documents_df(spark, [])).count() == 0


@parametrize_scales
def test_line_dedup_matches_reference_on_sample_data(spark, data_folders, scale):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_test_table(data_folders[scale], "documents")
    ]
    expected = reference_line_dedup([row for row in rows if row[1] is not None])
    expected += Counter((*row, 0) for row in rows if row[1] is None)
    assert (
        collect_row_counts(jobs.deduplicate_lines(spark, data_folders[scale]))
        == expected
    )
