"""Brute-force reference implementations and invariant checks for jobs not expressible in SQL.

Each check is named after its job, and takes the job's output rows and a DuckDB connection to
its input tables.
"""

from collections import Counter, defaultdict

import numpy as np
import pytest

from deckspark.definitions import build_sql
from deckspark.models import HOLDOUT_START
from deckspark.operators.players import PLAYER_ID_RANGE
from tests.support import fetch_rows


def index_by_key(rows, *key):
    rows_by_key = {
        tuple(row[name] for name in key) if key[1:] else row[key[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def fetch_main_deck_sets(db):
    sql = f"SELECT deck_id, list(card) AS cards FROM ({build_sql('main_cards')}) GROUP BY deck_id"
    return {row["deck_id"]: frozenset(row["cards"]) for row in fetch_rows(db, sql)}


def fetch_deck_contents(db):
    sql = f"""
        SELECT deck_id, min(since) AS since, list(card) FILTER (sideboard = 0) AS main,
               coalesce(list(card) FILTER (sideboard = 1), []) AS side,
               CAST(list_sort(list((sideboard, card, copies))) AS VARCHAR) AS content
        FROM ({build_sql("deck_cards")}) GROUP BY deck_id"""
    return index_by_key(fetch_rows(db, sql), "deck_id")


def iter_deck_overlaps(card_sets):
    """Yield each deck's index, all deck sizes, and its intersection size with every deck."""
    columns = {card: index for index, card in enumerate(set().union(*card_sets))}
    incidence = np.zeros((len(card_sets), len(columns)), np.float32)
    for row, cards in enumerate(card_sets):
        incidence[row, [columns[card] for card in cards]] = 1
    sizes = incidence.sum(axis=1, dtype=float)
    for start in range(0, len(card_sets), 1000):
        for row, overlaps in enumerate(
            incidence[start : start + 1000] @ incidence.T, start
        ):
            yield row, sizes, overlaps.astype(float)


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component, using breadth-first search."""
    adjacency, components = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for node in nodes:
        if node not in components:
            members, frontier = set(), {node}
            while frontier:
                members |= frontier
                frontier = (
                    set().union(*(adjacency[vertex] for vertex in frontier)) - members
                )
            components.update(dict.fromkeys(members, members))
    return components


def score_of(side):
    return {"win": 1, "draw": 0.5, "loss": 0}[side["outcome"]]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def find_nearest_card_names(db):
    catalog = {
        r["card"]: r["card"].strip(" ").lower()
        for r in fetch_rows(db, "FROM card_catalog")
    }
    unmatched_sql = """SELECT card, count(DISTINCT (deck_id, pos)) AS line_count
                FROM deck_lines ANTI JOIN card_catalog USING (card)
                WHERE card IS NOT NULL GROUP BY card"""
    expected = []
    for unmatched in fetch_rows(db, unmatched_sql):
        normalized = unmatched["card"].strip(" ").lower()
        # Prefilter: within two edits, the character sets differ by at most four elements.
        candidates = (
            card
            for card, name in catalog.items()
            if len(set(name) ^ set(normalized)) <= 4
        )
        ranked = sorted(
            (edit_distance(normalized, catalog[card]), card) for card in candidates
        )
        distance, suggestion = (
            ranked[0] if ranked and ranked[0][0] <= 2 else (None, None)
        )
        expected.append(unmatched | {"suggestion": suggestion, "distance": distance})
    return index_by_key(expected, "card")


def card_name_repair(rows, db):
    assert index_by_key(rows, "card") == find_nearest_card_names(db)


def repaired_card_totals(rows, db):
    repairs = {
        card: row["suggestion"] for card, row in find_nearest_card_names(db).items()
    }
    expected = defaultdict(Counter)
    for totals in fetch_rows(db, build_sql("card_totals")):
        card = totals.pop("card")
        expected[repairs.get(card) or card].update(totals, spellings=1)
    assert index_by_key(rows, "card") == {
        card: {"card": card, **sums} for card, sums in expected.items()
    }


def deck_families(rows, db):
    card_sets = fetch_main_deck_sets(db)
    deck_ids = list(card_sets)
    edges = [
        (deck_ids[row], deck_ids[other])
        for row, sizes, overlaps in iter_deck_overlaps(list(card_sets.values()))
        for other in np.flatnonzero(
            (sizes - overlaps <= 1) & (sizes[row] - overlaps <= 1)
        )
    ]
    expected = {
        deck: (min(group), len(group))
        for deck, group in find_components(deck_ids, edges).items()
    }
    actual = {
        deck: (r["family_id"], r["family_size"])
        for deck, r in index_by_key(rows, "deck_id").items()
    }
    assert actual == expected


def similar_deck_search(rows, db):
    card_sets = fetch_main_deck_sets(db)
    actual = index_by_key(rows, "deck_id")
    for deck, row in actual.items():
        cards = card_sets[deck]
        neighbour_cards = card_sets[row["neighbour_id"]]
        assert deck != row["neighbour_id"]
        assert (
            row["similarity"]
            == len(cards & neighbour_cards) / len(cards | neighbour_cards)
            >= 0.8
        )
    deck_ids, best_by_deck = list(card_sets), {}
    for row, sizes, overlaps in iter_deck_overlaps(list(card_sets.values())):
        overlaps[row] = 0
        max_jaccard = (overlaps / (sizes + sizes[row] - overlaps)).max()
        if max_jaccard >= 0.8:
            best_by_deck[deck_ids[row]] = max_jaccard
    assert sum(
        row["similarity"] == best_by_deck[deck] for deck, row in actual.items()
    ) >= 0.96 * len(best_by_deck)


def archetype_win_rate_errors(rows, db):
    sql = f"""
        SELECT archetype, count(*) AS played, count(*) FILTER (outcome = 'win') AS wins
        FROM ({build_sql("deck_sides")}) JOIN deck_labels USING (deck_id)
        GROUP BY archetype, tournament_number ORDER BY ALL"""
    expected = group_by_key(fetch_rows(db, sql), lambda r: r["archetype"])
    actual = index_by_key(rows, "archetype")
    assert actual.keys() == expected.keys()
    for archetype, tournaments in expected.items():
        row, count = actual[archetype], len(tournaments)
        wins, played = (
            np.array([t[name] for t in tournaments]) for name in ("wins", "played")
        )
        assert (row["appearances"], row["tournament_count"]) == (played.sum(), count)
        assert row["win_rate"] == wins.sum() / played.sum()
        resamples = np.random.default_rng(0).integers(count, size=(5000, count))
        std_error = (wins[resamples].sum(axis=1) / played[resamples].sum(axis=1)).std()
        assert row["std_error"] == (
            pytest.approx(std_error, rel=0.2) if count >= 30 else None
        )


def player_elo_monthly(rows, db):
    sides = fetch_rows(db, build_sql("duel_sides"))
    sides_by_month = group_by_key(
        sides, lambda side: side["reported_at"].date().replace(day=1)
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for month in sorted(sides_by_month):
        prev_ratings = ratings.copy()
        for player, duels in group_by_key(
            sides_by_month[month], lambda side: side["player"]
        ).items():
            expected_scores = [
                1
                / (
                    1
                    + 10 ** ((prev_ratings[d["opponent"]] - prev_ratings[player]) / 400)
                )
                for d in duels
            ]
            residual = sum(map(score_of, duels)) - sum(expected_scores)
            ratings[player] += min(32, 700 / len(duels)) * residual
            expected[player, month] = (
                len(duels),
                pytest.approx(ratings[player], abs=1e-7),
            )
    actual = index_by_key(rows, "player", "month_start")
    assert {
        key: (row["duels"], row["rating"]) for key, row in actual.items()
    } == expected


def player_strength(rows, db):
    sides = fetch_rows(db, build_sql("duel_sides"))
    actual = index_by_key(rows, "player")
    assert {name: r["duels"] for name, r in actual.items()} == Counter(
        s["player"] for s in sides
    )
    index_by_player = {player: index for index, player in enumerate(actual)}
    players, opponents = (
        np.array([index_by_player[s[k]] for s in sides], int)
        for k in ("player", "opponent")
    )
    score = np.bincount(players, [score_of(side) for side in sides]) + 2
    strength = np.ones(len(index_by_player))
    prev_strength = np.zeros(len(index_by_player))
    while not np.allclose(strength, prev_strength, rtol=1e-10, atol=0):
        weighted_duels = np.bincount(
            players, 1 / (strength[players] + strength[opponents])
        )
        prev_strength = strength
        strength = score / (4 / (strength + 1) + weighted_duels)
    assert [row["strength"] for row in actual.values()] == pytest.approx(
        list(strength), rel=0.01
    )


def approx_round_pace(rows, db):
    sql = f"""
        SELECT coalesce(game_format, 'unknown') AS game_format,
               (epoch_us(reported_at) - lag(epoch_us(reported_at))
                   OVER (PARTITION BY tournament_number, player ORDER BY reported_at)) / 1e6 AS gap
        FROM ({build_sql("duel_sides")}) LEFT JOIN tournaments USING (tournament_number)
        QUALIFY gap > 0 AND gap <= 14400"""
    gaps_by_format = group_by_key(fetch_rows(db, sql), lambda row: row["game_format"])
    actual = index_by_key(rows, "game_format", "pct")
    assert actual.keys() == {
        (name, pct) for name in gaps_by_format for pct in (50, 90, 99)
    }
    for (name, pct), row in actual.items():
        gaps = np.array([r["gap"] for r in gaps_by_format[name]])
        estimate = row["gap_seconds"]
        assert row["gaps"] == len(gaps) and estimate in gaps
        assert 100 * (gaps < estimate).mean() <= pct + 0.5
        assert 100 * (gaps <= estimate).mean() >= pct - 0.5


def _check_ids(rows, db, usernames_sql, used_ids_sql):
    registered = index_by_key(fetch_rows(db, build_sql("registered_ids")), "username")
    assert index_by_key(rows, "username").keys() == {
        n for (n,) in db.sql(usernames_sql).fetchall()
    } - {None}
    existing_ids = {
        row["username"]: row["player_id"] for row in rows if not row["is_new"]
    }
    assert existing_ids == {
        username: row["registered_id"] for username, row in registered.items()
    }
    new_ids = [row["player_id"] for row in rows if row["is_new"]]
    assert (
        len(set(new_ids)) == len(new_ids)
        and None not in new_ids
        and all(pid in PLAYER_ID_RANGE for pid in new_ids)
    )
    assert not set(new_ids) & {pid for (pid,) in db.sql(used_ids_sql).fetchall()}


def assign_player_ids(rows, db):
    player_id_assign(rows, db)


def player_id_assign(rows, db):
    usernames_sql = """SELECT username FROM id_registry UNION SELECT username FROM id_candidates
                   UNION SELECT player_username FROM deck_lines"""
    used_ids_sql = (
        "SELECT player_id FROM id_registry UNION SELECT player_id FROM deck_lines"
    )
    _check_ids(rows, db, usernames_sql, used_ids_sql)


def player_identity_groups(rows, db):
    sql = "FROM id_registry UNION SELECT player_id, player_username FROM deck_lines"
    pairs = [pair for pair in db.sql(sql).fetchall() if pair[1] is not None]
    usernames = {username for _, username in pairs}
    components = find_components(
        usernames, (pair for pair in pairs if pair[0] is not None)
    )
    expected = {}
    for members in {id(members): members for members in components.values()}.values():
        names = members & usernames
        expected |= dict.fromkeys(
            names, (min(names), len(names), min(members - names, default=None))
        )
    assert {
        name: tuple(r.values())[1:]
        for name, r in index_by_key(rows, "username").items()
    } == expected


def approx_players_per_card(rows, db):
    sql = f"""
        SELECT card, coalesce(month, 'all') AS period, count(DISTINCT player_username) AS players
        FROM (SELECT *, strftime(submitted_at, '%Y-%m') AS month FROM ({build_sql("played_lines")}))
        WHERE player_username IS NOT NULL
        GROUP BY GROUPING SETS ((card, month), (card))"""
    actual = index_by_key(rows, "card", "period")
    exact = index_by_key(fetch_rows(db, sql), "card", "period")
    assert actual.keys() == exact.keys()
    for key, row in exact.items():
        assert abs(actual[key]["players"] - row["players"]) <= 0.05 * row["players"]


def archetype_classifier(rows, db):
    decks = fetch_deck_contents(db)
    actual = index_by_key(rows, "deck_id")
    labels = dict(db.sql("FROM deck_labels").fetchall())
    assert actual.keys() == decks.keys()
    for deck, row in actual.items():
        split = "train" if decks[deck]["since"] < HOLDOUT_START else "test"
        assert row["split"] == (split if deck in labels else "unlabelled")
    splits = group_by_key(rows, lambda row: row["split"])
    train_labels = {labels[row["deck_id"]] for row in splits["train"]} or {None}
    assert {row["predicted"] for row in rows} <= train_labels
    for duplicates in group_by_key(
        rows, lambda row: decks[row["deck_id"]]["content"]
    ).values():
        assert len({row["predicted"] for row in duplicates}) == 1
    if len(splits["train"]) >= 500:
        assert (
            np.mean([r["predicted"] == labels[r["deck_id"]] for r in splits["test"]])
            >= 0.9
        )


def archetype_clusters(rows, db):
    card_sets = fetch_main_deck_sets(db)
    labels = dict(db.sql("FROM deck_labels").fetchall())
    assert index_by_key(rows, "deck_id").keys() == card_sets.keys()
    for duplicates in group_by_key(
        rows, lambda row: card_sets[row["deck_id"]]
    ).values():
        assert len({row["cluster_id"] for row in duplicates}) == 1
    majority_count = 0
    for cluster, members in group_by_key(rows, lambda row: row["cluster_id"]).items():
        card_counts = Counter(
            card for row in members for card in card_sets[row["deck_id"]]
        )
        top_cards = sorted(card_counts, key=lambda card: (-card_counts[card], card))[:5]
        assert 0 <= cluster < 50 and all(
            row["top_cards"] == top_cards for row in members
        )
        label_counts = Counter(
            labels[row["deck_id"]] for row in members if row["deck_id"] in labels
        )
        majority_count += max(label_counts.values(), default=0)
    if len(labels) >= 1000:
        assert majority_count / len(labels.keys() & card_sets.keys()) >= 0.7


def match_outcome_model(rows, db):
    decided_sql = (
        f"FROM ({build_sql('duel_sides')}) WHERE seat = 1 AND outcome <> 'draw'"
    )
    matches_by_holdout = group_by_key(
        fetch_rows(db, decided_sql), lambda match: match["reported_at"] >= HOLDOUT_START
    )
    actual = {
        match: row["player_1_won"]
        for match, row in index_by_key(rows, "match_id").items()
    }
    assert actual == {
        match["match_id"]: match["outcome"] == "win"
        for match in matches_by_holdout[True]
    }
    assert all(0 < row["probability"] < 1 for row in rows)
    if len(matches_by_holdout[False]) >= 50_000:
        assert (
            np.mean([(row["probability"] - row["player_1_won"]) ** 2 for row in rows])
            < 0.245
        )


def sideboard_suggestions(rows, db):
    decks_by_holdout = group_by_key(
        fetch_deck_contents(db).values(), lambda deck: deck["since"] >= HOLDOUT_START
    )
    card_counts = Counter(
        card for deck in decks_by_holdout[False] for card in deck["side"]
    )
    test_decks = {
        deck["deck_id"]: deck for deck in decks_by_holdout[True] if deck["main"]
    }
    ranks = range(1, min(5, len(card_counts)) + 1)
    assert index_by_key(rows, "deck_id", "place").keys() == {
        (deck, n) for deck in test_decks for n in ranks
    }
    assert {
        card for _, card in index_by_key(rows, "deck_id", "card")
    } <= card_counts.keys()
    if len(decks_by_holdout[False]) >= 1000:
        top_cards = {card for card, _ in card_counts.most_common(5)}
        baseline = sum(
            len(top_cards.intersection(deck["side"])) for deck in test_decks.values()
        )
        assert (
            sum(row["card"] in test_decks[row["deck_id"]]["side"] for row in rows)
            >= 2 * baseline
        )


def card_share_forecast(rows, db):
    sql = f"""
        SELECT date_trunc('month', submitted_at) AS month, card, count(DISTINCT deck_id) AS decks
        FROM ({build_sql("played_lines")}) GROUP BY GROUPING SETS ((month, card), (month))"""
    counts = {
        key: row["decks"]
        for key, row in index_by_key(fetch_rows(db, sql), "month", "card").items()
    }
    *train_months, target_month = sorted({month for month, _ in counts}) or [None]

    def compute_share(month, card):
        return counts.get((month, card), 0) / counts[month, None]

    cards = {card for month, card in counts if month != target_month} - {None}
    assert {c: row["actual"] for c, row in index_by_key(rows, "card").items()} == {
        card: compute_share(target_month, card) for card in cards
    }
    assert all(0 <= row["forecast"] <= 1 for row in rows)
    if sum(counts[month, None] for month in train_months) >= 20_000:
        means = [
            np.mean([compute_share(month, row["card"]) for month in train_months])
            for row in rows
        ]
        actual, forecast = (
            np.array([row[n] for row in rows]) for n in ("actual", "forecast")
        )
        assert np.abs(forecast - actual).mean() < np.abs(means - actual).mean()


def card_substitutes(rows, db):
    card_types = dict(db.sql("SELECT card, card_type FROM card_catalog").fetchall())
    index_by_key(rows, "card", "substitute")
    for card, substitutes in group_by_key(rows, lambda row: row["card"]).items():
        substitutes.sort(key=lambda row: row["place"])
        scores = [row["score"] for row in substitutes]
        assert [row["place"] for row in substitutes] == [1, 2, 3, 4, 5][
            : len(substitutes)
        ]
        assert (
            scores == sorted(scores, reverse=True) and 0 < scores[-1] <= scores[0] <= 1
        )
        assert all(
            r["substitute"] != card and card_types[r["substitute"]] == card_types[card]
            for r in substitutes
        )

    # The labels are held out: substitutes should also appear in the card's most common archetype.
    labelled_sql = f"FROM ({build_sql('main_cards')}) JOIN deck_labels USING (deck_id) ORDER BY ALL"
    archetype_counts = {
        card: Counter(row["archetype"] for row in card_rows)
        for card, card_rows in group_by_key(
            fetch_rows(db, labelled_sql), lambda row: row["card"]
        ).items()
    }
    eval_rows = [
        row
        for row in rows
        if archetype_counts.get(row["card"], Counter()).total() >= 10
    ]
    if len(eval_rows) >= 1000:
        top_archetype = {
            card: counts.most_common(1)[0][0]
            for card, counts in archetype_counts.items()
        }
        assert (
            np.mean(
                [
                    top_archetype[r["card"]]
                    in archetype_counts.get(r["substitute"], ())
                    for r in eval_rows
                ]
            )
            >= 0.7
        )


def substitute_hit_rates(rows, db):
    swap_counts_sql = """SELECT card_type, count(DISTINCT swap_id) FROM card_swaps
                 JOIN card_catalog ON card = card_out WHERE card_in <> card_out GROUP BY ALL"""
    assert {row["card_type"]: row["swaps"] for row in rows} == dict(
        db.sql(swap_counts_sql).fetchall()
    )
    swaps, hits, baseline = (
        sum(r[n] for r in rows) for n in ("swaps", "hits", "baseline_hits")
    )
    assert max(hits, baseline) <= swaps
    if swaps >= 1000:
        assert hits >= 2 * baseline > 0
