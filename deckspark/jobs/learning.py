"""Jobs that train, apply and evaluate models."""

import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deckspark.models import (
    HOLDOUT_START,
    archetypes,
    forecast,
    outcomes,
    sideboards,
    substitutes,
)
from deckspark.operators.matches import current_matches
from deckspark.plans.staging import materialize, create_scratch_folder
from deckspark.sources.inputs import read_table, read_tables
from deckspark.sources.tables import overwrite_table


def archetype_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    holdout_start: datetime = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train a classifier on pre-holdout labeled decks and predict every deck's archetype.

    Writes the holdout accuracy and the saved model's path to ``classifier_report``. Pass that path
    as ``model_path`` to classify new decks without retraining.
    """
    output = output or create_scratch_folder(spark)
    lines, labels = read_tables(spark, source, "deck_lines", "deck_labels")
    features = archetypes.build_deck_features(lines)
    decks = materialize(archetypes.with_split(features, labels, holdout_start))
    train_df = decks.filter(col("split") == "train")
    if model_path:
        predictions = PipelineModel.load(model_path).transform(decks)
    elif train_df.isEmpty():
        predictions = decks.withColumn("predicted", lit(None).cast("string"))
    else:
        model = archetypes.fit_classifier(train_df)
        model_path = f"{output}/classifiers/{uuid.uuid4().hex}"
        predictions = model.transform(decks)
        model.save(model_path)

    predictions = predictions.select("deck_id", "split", "archetype", "predicted")
    predictions = overwrite_table(predictions, f"{output}/predicted_archetypes")
    model_path_col = lit(model_path).cast("string")
    report = archetypes.classifier_accuracy(predictions).withColumn(
        "model_path", model_path_col
    )
    overwrite_table(report, f"{output}/classifier_report")
    return predictions.drop("archetype")


def archetype_clusters(
    spark: SparkSession, source: str, clusters: int = archetypes.NUM_CLUSTERS
) -> DataFrame:
    """Cluster decks into archetypes and describe each cluster by its most played cards."""
    return archetypes.cluster_decks(read_table(spark, source, "deck_lines"), clusters)


def match_outcome_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Predict the winners of holdout matches from earlier results and both players' decks.

    Writes the model to ``outcome_model`` and its holdout error to
    ``outcome_report``.
    """
    output = output or create_scratch_folder(spark)
    lines, labels = read_tables(spark, source, "deck_lines", "deck_labels")
    matches = current_matches(read_table(spark, source, "match_reports"))
    matches = materialize(outcomes.decided_matches(matches, lines, labels))
    is_train = col("reported_at") < holdout_start
    model = outcomes.fit_outcome_model(matches.filter(is_train))
    model = overwrite_table(model, f"{output}/outcome_model")
    predictions = outcomes.predict_outcomes(
        matches.filter(~is_train), model, "player_1_won"
    )
    predictions = overwrite_table(predictions, f"{output}/predicted_outcomes")
    overwrite_table(
        outcomes.evaluate_predictions(predictions), f"{output}/outcome_report"
    )
    return predictions


def sideboard_suggestions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Suggest five sideboard cards per holdout main deck, using rules learned from earlier decks.

    Writes the rules to ``sideboard_rules`` and the hit rate to ``sideboard_report``.
    """
    output = output or create_scratch_folder(spark)
    decks = materialize(sideboards.deck_zones(read_table(spark, source, "deck_lines")))
    train_df = decks.filter(col("since") < holdout_start)
    holdout_df = decks.filter(col("since") >= holdout_start)
    popular_cards = sideboards.most_common_side_cards(train_df)
    rules = overwrite_table(sideboards.fit_rules(train_df), f"{output}/sideboard_rules")
    suggestions = overwrite_table(
        sideboards.suggest_side_cards(holdout_df, rules, popular_cards),
        f"{output}/suggested_cards",
    )
    overwrite_table(
        sideboards.hit_rates(suggestions, holdout_df, popular_cards),
        f"{output}/sideboard_report",
    )
    return suggestions


def card_share_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each card's share of decks in the latest month from the preceding months."""
    return forecast.forecast_card_shares(read_table(spark, source, "deck_lines"))


def card_substitutes(
    spark: SparkSession, source: str, k: int = substitutes.NUM_SUBSTITUTES
) -> DataFrame:
    """Suggest substitutes for each card: cards of the same type that are played in its place."""
    lines, catalog = read_tables(spark, source, "deck_lines", "card_catalog")
    return substitutes.find_card_substitutes(lines, catalog, k)


def substitute_hit_rates(
    spark: SparkSession, source: str, k: int = substitutes.NUM_SUBSTITUTES
) -> DataFrame:
    """Evaluate the suggested substitutes against held-out card swaps from the deck editor.

    The baseline suggests the most common cards of the same type.
    """
    lines, catalog, swaps = read_tables(
        spark, source, "deck_lines", "card_catalog", "card_swaps"
    )
    suggestions = substitutes.find_card_substitutes(lines, catalog, k)
    baseline = substitutes.most_common_by_type(lines, catalog, k)
    return substitutes.swap_hit_rates(suggestions, baseline, swaps, catalog)
