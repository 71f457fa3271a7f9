"""Tests for card counts and rankings at both grains: one row per line and one row per copy."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deckspark.functions.zones import parse_zone
from deckspark.operators import lines, reports
from deckspark.plans import joins
from tests.support import make_df, make_line, collect_row_counts

COMPANION_CARD = "Owl, the Guide"
DECK = [
    make_line("1", 0, COMPANION_CARD, 1, companion=True),
    make_line("1", 1, "Red Bolt", 4),
    make_line("1", 2, "Blue Ring", 3),
    make_line("1", 3, "Red Bolt", 2, sideboard=1),
    make_line("1", 4, COMPANION_CARD, 1, sideboard=1),
]

LINES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "b", "", None]),
        st.none() | st.integers(-2, 5),
        st.sampled_from([0, 1, 2, None]),
    ),
    min_size=20,
)


@pytest.mark.parametrize(
    "report, expected",
    [
        (reports.top_cards, [("Red Bolt", 6), ("Blue Ring", 3), (COMPANION_CARD, 2)]),
        (
            reports.top_main_cards,
            [("Red Bolt", 4), ("Blue Ring", 3), (COMPANION_CARD, 1)],
        ),
        (reports.top_sideboard_cards, [("Red Bolt", 2), (COMPANION_CARD, 1)]),
        (reports.top_companions, [(COMPANION_CARD, 1)]),
    ],
)
def test_both_grains_give_the_same_report(spark, report, expected):
    deck_df = make_df(spark, "deck_lines", DECK)
    assert report(deck_df, weight="qty").collect() == expected
    assert report(lines.expand_copies(deck_df)).collect() == expected


@pytest.mark.parametrize(
    "selector, zone",
    [
        ("All", "all"),
        ("MAIN", "main"),
        ("mainboard", "main"),
        ("small sideboard", "all"),
        ("Sb", "sideboard"),
        ("the board", "sideboard"),
        ("Companions", "companion"),
        ("", "all"),
    ],
)
def test_parse_zone_returns_first_matching_zone(selector, zone):
    assert parse_zone(selector) == zone


def test_ties_and_names_are_sorted_by_code_point(spark):
    names = ["Zed", "apple", "Éclair", "Ｚ", "🎲"]
    deck_df = make_df(
        spark,
        "deck_lines",
        [make_line("1", pos, name) for pos, name in enumerate(names[::-1])],
    )
    assert [row.card for row in reports.top_cards(deck_df, k=4).collect()] == names[:4]
    assert [
        row.card for row in reports.count_cards_by_name(deck_df, k=2).collect()
    ] == names[:2]
    descending_df = reports.count_cards_by_name(deck_df, descending=True, k=2)
    assert [row.card for row in descending_df.collect()] == ["🎲", "Ｚ"]


def test_totals_do_not_overflow_an_int(spark):
    max_int = 2**31 - 1
    deck_df = make_df(
        spark, "deck_lines", [make_line("1", pos, "A", max_int) for pos in range(3)]
    )
    assert collect_row_counts(reports.card_totals(deck_df)) == {
        ("A", 3, 3 * max_int, 3 * max_int, 0, 0): 1
    }


@pytest.mark.parametrize("sieve_words", [1, joins.SIEVE_WORDS])
def test_deduplicates_lines_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    positions = [-(2**31), -65, -1, 0, 31, 32, 63, 64, 127, 2**31 - 1]
    unique_rows = [
        (str(deck_id), pos) for deck_id in [*positions, "clean"] for pos in positions
    ]
    duplicate_rows = [(str(pos), pos) for pos in positions]
    lines_df = make_df(spark, "deck_id string, pos int", unique_rows + duplicate_rows)
    assert collect_row_counts(lines.deduplicate_lines(lines_df)) == dict.fromkeys(
        unique_rows, 1
    )


def test_copy_numbers_are_contiguous_across_chunks(spark):
    qty = 2 * lines.COPIES_PER_CHUNK + 1
    copies_df = lines.expand_copies(
        make_df(spark, "deck_lines", [make_line("1", 0, "A", qty)])
    )
    assert collect_row_counts(copies_df, "copy_no", "qty") == {
        (copy_no, qty): 1 for copy_no in range(qty)
    }


@given(LINES_STRATEGY)
def test_counting_copies_equals_summing_quantities(spark, rows):
    deck_df = make_df(
        spark, "deck_lines", [make_line("1", pos, *row) for pos, row in enumerate(rows)]
    )
    copy_totals_df = reports.compute_zone_totals(
        lines.expand_copies(deck_df).repartition(3)
    )
    assert collect_row_counts(copy_totals_df) == collect_row_counts(
        reports.compute_zone_totals(deck_df, "qty")
    )


def test_deck_exceeding_max_collected_positions_is_fully_aggregated(spark):
    positions = range(-50, 3 * lines.MAX_COLLECTED_POSITIONS - 50)
    rows = [make_line("1", pos, "AB"[pos % 2], 2) for pos in positions]
    (deck,) = lines.deck_cards(
        make_df(spark, "deck_lines", rows * 2), ["card"]
    ).collect()
    assert deck.cards == [("A", len(positions)), ("B", len(positions))]
