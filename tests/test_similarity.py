"""Deck family, neighbour and card package tests on synthetic near-duplicate or oversized decks."""

import itertools
import random

from deckspark.jobs import cards
from deckspark.operators import metagame
from deckspark.plans.cooccurrence import count_together
from deckspark.sources.inputs import read_table
from tests.support import make_deck, collect_row_counts, write_tables

CARD_POOL = [f"Card {number}" for number in range(400)]


def generate_near_duplicate_decks(rng, count):
    """Generate variants of one decklist that all fall into the same buckets."""
    decklists = (
        rng.sample(CARD_POOL[:18], 17) + rng.sample(CARD_POOL[18:], 3)
        for _ in range(count)
    )
    return [
        row
        for deck_id, card_names in enumerate(decklists)
        for row in make_deck(str(deck_id), card_names)
    ]


def test_card_pairs_prunes_infrequent_cards_before_pairing(
    spark, tmp_path, monkeypatch
):
    def count_with_size_check(baskets, column):
        assert baskets.filter(f"size({column}) > 2").isEmpty()
        return count_together(baskets, column)

    monkeypatch.setattr(metagame, "count_together", count_with_size_check)
    lines = [row for n in range(4) for row in make_deck(str(n), "AB")]
    lines += make_deck("long", ["A", "B", *map(str, range(6000))])
    pairs_df = cards.card_pairs(spark, write_tables(tmp_path, deck_lines=lines))
    assert collect_row_counts(pairs_df, "card_a", "card_b", "decks") == {
        ("A", "B", 5): 1
    }


def test_packages_fully_count_oversized_decks_across_multiple_blocks(spark, tmp_path):
    lines = [
        row
        for n in range(2500)
        for row in make_deck(str(n), CARD_POOL[:4] if n < 123 else [CARD_POOL[-1]])
    ]
    lines += [row for n in range(3) for row in make_deck(f"long{n}", CARD_POOL)]
    source = write_tables(tmp_path, deck_lines=lines, tournaments=[])
    package_rows = cards.frequent_card_packages(spark, source).collect()
    assert {(tuple(row.cards), row.decks, row.support) for row in package_rows} == {
        (package, 126, 126 / 2503)
        for size in (3, 4)
        for package in itertools.combinations(CARD_POOL[:4], size)
    }
