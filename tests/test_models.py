"""Tests for model persistence, evaluation reports, symmetry, determinism and data leakage."""

import random

import pytest
from pyspark.ml.clustering import KMeans

from deckspark.jobs import learning
from deckspark.models import outcomes, sideboards
from deckspark.sources.tables import open_table
from tests.support import (
    make_deck,
    make_df,
    make_line,
    make_timestamp,
    make_report,
    collect_row_counts,
    write_tables,
)

LATER_HOURS = 24 * 120
LATER_SUBMISSION = {"submitted_at": make_timestamp(LATER_HOURS)}


def test_saved_classifier_labels_new_decks_and_ignores_held_out_labels(spark, tmp_path):
    lines = make_deck("1", "ABC") + make_deck("2", "XYZ")
    lines += make_deck("3", "ABD", **LATER_SUBMISSION) + make_deck(
        "4", "Q", **LATER_SUBMISSION
    )
    labels = [("1", "Early"), ("2", "Late"), ("3", "Early"), ("4", "Unseen")]
    source = write_tables(tmp_path, deck_lines=lines, deck_labels=labels)
    learning.archetype_classifier(spark, source, str(tmp_path))
    summary = open_table(spark, f"{tmp_path}/classifier_report").read().first()
    assert summary[:3] == (2, 2, 0.5)
    new_source = write_tables(
        tmp_path / "further", deck_lines=make_deck("9", "YZW"), deck_labels=[]
    )
    predictions_df = learning.archetype_classifier(
        spark, new_source, model_path=summary.model_path
    )
    assert collect_row_counts(predictions_df) == {("9", "unlabelled", "Late"): 1}


def test_classifier_handles_a_single_archetype(spark, tmp_path):
    lines = make_deck("1", "A") + make_deck("2", "B")
    source = write_tables(tmp_path, deck_lines=lines, deck_labels=[("1", "Only")])
    assert collect_row_counts(
        learning.archetype_classifier(spark, source), "predicted"
    ) == {("Only",): 2}


def test_clusters_do_not_depend_on_row_order_or_partitions(spark, tmp_path, configure):
    rng = random.Random(1)
    lines = [
        row
        for n in range(300)
        for row in make_deck(str(n), rng.sample("ABCDEFGHIJKLMNOP", 5))
    ]
    baseline_df = learning.archetype_clusters(
        spark, write_tables(tmp_path / "1", deck_lines=lines), 6
    )
    expected = collect_row_counts(baseline_df, "deck_id", "cluster_id")
    configure({"spark.sql.shuffle.partitions": "3"})
    write_tables(tmp_path / "2", deck_lines=lines[::2])
    source = write_tables(tmp_path / "2", deck_lines=lines[::-1])
    reordered_df = learning.archetype_clusters(spark, source, 6)
    assert collect_row_counts(reordered_df, "deck_id", "cluster_id") == expected


def test_each_archetype_gets_one_cluster_despite_class_imbalance(spark, tmp_path):
    rng = random.Random(1)
    archetypes = "AAAAAAABCD" * 30
    lines = [
        row
        for n, name in enumerate(archetypes)
        for row in make_deck(
            f"{name}{n}", [f"{name}{card}" for card in rng.sample(range(14), 10)]
        )
    ]
    clusters_df = learning.archetype_clusters(
        spark, write_tables(tmp_path, deck_lines=lines), 4
    )
    pairs = {
        (deck_id[0], cluster)
        for deck_id, cluster in collect_row_counts(clusters_df, "deck_id", "cluster_id")
    }
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2, 3]


def test_outcome_model_trains_on_earlier_matches_only_and_is_symmetric(spark, tmp_path):
    results = (
        [("Ann won", 0)] * 32 + [("Bo won", 0)] * 8 + [("Bo won", LATER_HOURS)] * 100
    )
    reports = [
        make_report(n, n, "Ann", "Bo", *result) for n, result in enumerate(results)
    ]
    source = write_tables(
        tmp_path, match_reports=reports, deck_lines=[], deck_labels=[]
    )
    ((probability,),) = collect_row_counts(
        learning.match_outcome_model(spark, source, str(tmp_path)), "probability"
    )
    assert 0.6 < probability < 0.9
    summary = open_table(spark, f"{tmp_path}/outcome_report").read().first()
    assert summary == pytest.approx((100, probability**2, 0))

    feature_schema = (
        "player_1 string, player_2 string, archetype_1 string, archetype_2 string"
    )
    schema = f"match_id bigint, {feature_schema}"
    matches_df = make_df(
        spark, schema, [(1, "Bo", "Ann", None, None), (2, "New", "Newer", "Burn", None)]
    )
    model_df = open_table(spark, f"{tmp_path}/outcome_model").read()
    assert dict(
        outcomes.predict_outcomes(matches_df, model_df).collect()
    ) == pytest.approx({1: 1 - probability, 2: 0.5})


def test_suggestions_use_main_deck_without_leaking_held_out_sideboard(spark, tmp_path):
    lines = [row for n in range(6) for row in make_deck(f"a{n}", "AB", side="pq")]
    lines += [row for n in range(3) for row in make_deck(f"x{n}", "XY", side="z")]
    lines += make_deck("known", "X", side="zw", **LATER_SUBMISSION) + make_deck(
        "strange", "M", side="w", **LATER_SUBMISSION
    )
    source = write_tables(tmp_path, deck_lines=lines)
    suggestions = sorted(
        collect_row_counts(learning.sideboard_suggestions(spark, source, str(tmp_path)))
    )
    assert "".join(card for _, _, card in suggestions) == "zpq" + "pqz"
    assert open_table(spark, f"{tmp_path}/sideboard_report").read().first() == (
        6,
        1,
        1,
        1 / 6,
    )


def test_forecast_follows_trend_without_leaking_target_month(spark, tmp_path):
    lines = [
        row
        for month, player_count in enumerate([1, 3, 5, 7, 0])
        for n in range(10)
        for row in make_deck(
            f"{month}-{n}",
            "A" if n < player_count else "B",
            submitted_at=make_timestamp(750 * month),
        )
    ]
    forecast_df = learning.card_share_forecast(
        spark, write_tables(tmp_path, deck_lines=lines)
    )
    assert forecast_df.filter("card = 'A'").first()[1:] == pytest.approx((0, 0.7))


def test_classifier_distinguishes_archetypes_by_card_quantity(spark, tmp_path):
    quantities_by_archetype = {"Few": (4, 24), "Many": (24, 4)}
    lines = [
        make_line(archetype + suffix, pos, "AB"[pos], qty, **overrides)
        for archetype, quantities in quantities_by_archetype.items()
        for pos, qty in enumerate(quantities)
        for suffix, overrides in (("", {}), (" later", LATER_SUBMISSION))
    ]
    source = write_tables(
        tmp_path,
        deck_lines=lines,
        deck_labels=[(archetype, archetype) for archetype in quantities_by_archetype],
    )
    predictions = collect_row_counts(
        learning.archetype_classifier(spark, source), "deck_id", "predicted"
    )
    assert len(predictions) == 4 and all(
        deck_id.startswith(archetype) for deck_id, archetype in predictions
    )


def test_clustering_converges_before_max_iterations(spark, data_folders, monkeypatch):
    original_fit, models = KMeans.fit, []
    monkeypatch.setattr(
        KMeans, "fit", lambda *args: models.append(original_fit(*args)) or models[-1]
    )
    learning.archetype_clusters(spark, data_folders["sf0.01"])
    assert 3 < models[0].summary.numIter < models[0].getMaxIter()


def test_rules_for_large_sideboard_prefer_shared_cards_then_first_cards(spark):
    lines = make_deck("1", "A", [f"{n:04}" for n in range(3000)]) + make_deck(
        "2", "A", ["2999"]
    )
    rules_df = sideboards.fit_rules(
        sideboards.deck_zones(make_df(spark, "deck_lines", lines)), k=3
    )
    assert set(collect_row_counts(rules_df, "card")) == {
        ("2999",),
        ("0000",),
        ("0001",),
    }


def test_substitutes_are_the_cards_that_share_a_slot(spark, tmp_path):
    rng = random.Random(1)

    def sample_cards(archetype):
        return [f"{archetype}{slot}{rng.choice('xy')}" for slot in range(6)]

    lines = [
        row for n in range(300) for row in make_deck(str(n), sample_cards("ABC"[n % 3]))
    ]
    catalog = [(card, "Unit", 4) for card in {row["card"] for row in lines}]
    source = write_tables(tmp_path, deck_lines=lines, card_catalog=catalog)
    top_substitutes = collect_row_counts(
        learning.card_substitutes(spark, source, k=1), "card", "substitute"
    )
    assert len(top_substitutes) == 36 and all(
        card[:2] == substitute[:2] for card, substitute in top_substitutes
    )
