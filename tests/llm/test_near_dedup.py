"""Test the Hamming join and near-duplicate clustering against all-pairs references."""

import random
from collections import Counter
from itertools import combinations

import pytest

from deckspark.definitions import build_sql
from deckspark.llm import hamming, jobs, set_links
from deckspark.llm.families import cluster_by_rare_items
from deckspark.llm.near_dedup import (
    drop_near_duplicates,
    choose_layout,
    find_near_duplicates,
)
from deckspark.plans import staging
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_rows,
    parametrize_scales,
    split_words,
)
from tests.support import assert_equals_sql, connect_duckdb, collect_row_counts


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def reference_duplicate_groups(rows, shingle_size, threshold_percent):
    def build_shingles(words):
        return {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingles = {
        doc_id: build_shingles(split_words(text.lower())) for doc_id, text in rows
    }
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    )
    roots = reference_component_roots(shingles, edges)
    return {(n, len(shingles[n]), roots[n], roots[n] == n): 1 for n in shingles}


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"e{rng.random()}"
    return words


@pytest.mark.parametrize(
    "layout", [hamming.SignatureLayout(4 - errors, errors) for errors in range(3)]
)
def test_hamming_join_finds_every_pair_within_the_radius(spark, layout):
    rng = random.Random(layout.errors)
    symbols = [rng.choices([0, 1, 1024, 2047], k=layout.symbols)]
    while len(symbols) < 250:
        edit_positions = set(
            rng.sample(range(layout.symbols), rng.randrange(layout.radius + 5))
        )
        source = enumerate(rng.choice(symbols))
        symbols.append(
            [rng.randrange(2048) if pos in edit_positions else s for pos, s in source]
        )

    def pack_chunks(row):
        starts = range(0, len(row), hamming.CHUNK_SYMBOLS)
        lanes = range(hamming.CHUNK_SYMBOLS)
        return [
            sum(row[start + lane] << hamming.LANE_BITS * lane for lane in lanes)
            for start in starts
        ]

    rows = [(node, pack_chunks(row)) for node, row in enumerate(symbols)]
    signatures_df = spark.createDataFrame(rows, "node long, signature array<long>")
    expected = {
        (a, b)
        for a, b in combinations(range(len(symbols)), 2)
        if sum(x != y for x, y in zip(symbols[a], symbols[b])) <= layout.radius
    }
    assert (
        set(
            collect_row_counts(
                hamming.find_close_pairs(signatures_df, layout, tile_members=8)
            )
        )
        == expected
    )
    roots = reference_component_roots(range(len(symbols)), expected)
    components_df = hamming.find_close_components(signatures_df, layout, tile_members=8)
    assert set(collect_row_counts(components_df)) == {
        (n, root) for n, root in roots.items() if n != root
    }


@pytest.mark.parametrize(
    "size, percent, block_sets", [(3, 85, 1024), (3, 85, 16), (5, 80, 40)]
)
def test_groups_match_all_pairs_reference(spark, size, percent, block_sets):
    rng = random.Random(size)
    base = generate_random_words(1, 150)
    passage = generate_random_words(2, 60)
    texts = [apply_random_edits(base, rng.randrange(1, 8), rng) for _ in range(200)]
    texts += [
        passage + generate_random_words(("tail", n).__repr__(), rng.randrange(20))
        for n in range(80)
    ]
    texts.append(generate_random_words(3, 120))
    for _ in range(80):
        texts.append(apply_random_edits(texts[-1], rng.choice([1, 2, 2, 2, 4]), rng))
    texts += [texts[5]] * 30 + [
        [w.upper() for w in texts[6]],
        ["a"],
        ["A"],
        ["a", "b"],
        ["b", "a"],
    ]
    rng.shuffle(texts)
    rows = [(n - 50, " ".join(words)) for n, words in enumerate(texts)]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), size, percent, block_sets
    )
    assert collect_row_counts(result_df) == reference_duplicate_groups(
        rows, size, percent
    )


def test_groups_match_reference_when_staged_in_few_files(spark, monkeypatch):
    monkeypatch.setattr(staging, "FILES_PER_CORE", 0)
    rng = random.Random(0)
    template = generate_random_words("template", 120)
    texts = [generate_random_words(0, 100)]
    while len(texts) < 60:
        texts.append(apply_random_edits(texts[-1], rng.choice([1, 2, 4]), rng))
    texts += [
        template + generate_random_words(n // 2 + 1, 50 + n % 2) for n in range(300)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), 3, 85, block_sets=10
    )
    assert collect_row_counts(result_df) == reference_duplicate_groups(rows, 3, 85)


@pytest.mark.parametrize("shape", ["clique", "chain"])
def test_large_group_avoids_all_pairs_block_comparison(spark, monkeypatch, shape):
    rng = random.Random(0)
    texts = [generate_random_words(0, 100)]
    original_tile_links = set_links._tile_links
    row_counts = []
    while len(texts) < 1500:
        texts.append(
            apply_random_edits(texts[0], 1, rng)
            if shape == "clique"
            else apply_random_edits(texts[-1], 2, rng)
        )

    def spy_tile_links(tiles_df, percent):
        row_counts.append(tiles_df.count())
        return original_tile_links(tiles_df, percent)

    monkeypatch.setattr(set_links, "_tile_links", spy_tile_links)
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, texts))), 3, 85, block_sets=10
    )
    assert collect_row_counts(result_df, "component_id") == {(0,): len(texts)}
    # With 150 blocks, comparing all block pairs would replicate each set 150 times.
    assert sum(row_counts) <= {"clique": 2, "chain": 40}[shape] * len(texts)


@pytest.mark.parametrize("shared_words", [120, 160])
def test_comparisons_scale_linearly_for_pages_sharing_a_template(
    spark, monkeypatch, shared_words
):
    template = generate_random_words("template", shared_words)
    original_pairs_across = hamming._pairs_across
    pair_counts = []

    def spy_pairs_across(entries_df, *args):
        bucket_sizes_df = entries_df.groupBy("key").count()
        pair_counts.append(
            bucket_sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]
        )
        return original_pairs_across(entries_df, *args)

    monkeypatch.setattr(hamming, "_pairs_across", spy_pairs_across)
    monkeypatch.delattr(set_links, "_large_group_links")
    for num_pages in 2000, 4000:
        # Give every page one near-duplicate so that none can be pruned based on its unique words.
        pages = (
            template + generate_random_words(n // 2, 200 - shared_words + n % 2)
            for n in range(num_pages)
        )
        result_df = find_near_duplicates(
            make_documents_df(spark, enumerate(map(" ".join, pages))), 3, 85
        )
        assert collect_row_counts(result_df, "doc_id", "component_id") == {
            (n, n - n % 2): 1 for n in range(num_pages)
        }
    assert pair_counts[1] <= 2.5 * pair_counts[0] and pair_counts[1] <= 200 * num_pages


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_rare_item_clustering_never_separates_similar_sets(spark, percent):
    rng = random.Random(percent)
    sets = [set(rng.sample(range(3000), 6)) | set(range(-4, 0)) for _ in range(40)]
    while len(sets) < 200:
        source = sorted(rng.choice(sets))
        sampled_items = rng.sample(source, max(len(source) - rng.randrange(3), 1))
        sets.append({*sampled_items, *rng.sample(range(3000), rng.randrange(3))})
    sets_df = spark.createDataFrame(
        enumerate(map(list, sets)), "node long, items array<long>"
    )
    roots = dict(list(collect_row_counts(cluster_by_rare_items(sets_df, percent))))
    cluster_ids = [roots.get(node, node) for node in range(len(sets))]
    for a, b in combinations(range(len(sets)), 2):
        is_similar = 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        assert cluster_ids[a] == cluster_ids[b] or not is_similar
    assert len(set(cluster_ids)) > 10


@pytest.mark.parametrize("block_items", [40, 10**6])
def test_rare_item_clustering_matches_reference_at_any_block_size(spark, block_items):
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(900), rng.randrange(1, 6)), -1, -(2**63)} for _ in range(150)
    ]
    sets += [set(), {2**63 - 1}, *({10**6 + n} for n in range(100))]
    item_counts = Counter(item for items in sets for item in items)
    min_node_by_item = {
        item: node for node, items in reversed(list(enumerate(sets))) for item in items
    }
    edges = [
        (node, min_node_by_item[item])
        for node, items in enumerate(sets)
        for rank, item in enumerate(
            sorted(items, key=lambda item: (item_counts[item], min_node_by_item[item]))
        )
        if 100 * (len(items) - rank) >= 70 * len(items)
    ]
    roots = reference_component_roots(range(len(sets)), edges)
    sets_df = spark.createDataFrame(
        enumerate(map(list, sets)), "node long, items array<long>"
    )
    result_df = cluster_by_rare_items(sets_df, 70, block_items)
    assert set(collect_row_counts(result_df)) == {
        (n, root) for n, root in roots.items() if n != root
    }
    assert cluster_by_rare_items(
        sets_df.filter("node >= 150"), 70, block_items
    ).isEmpty()


@pytest.mark.parametrize("crowded_members", [1, hamming.CROWDED_MEMBERS])
def test_links_pairs_at_threshold_but_not_below(spark, monkeypatch, crowded_members):
    monkeypatch.setattr(hamming, "CROWDED_MEMBERS", crowded_members)
    monkeypatch.setattr(hamming, "USUAL_SHARE", -1)
    rows = []
    for pair_id in range(300):
        words = generate_random_words(pair_id, 102)
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 87 - pair_id % 2])),
        ]
    assert collect_row_counts(
        find_near_duplicates(make_documents_df(spark, rows), 3, 85)
    ) == reference_duplicate_groups(rows, 3, 85)


def test_edge_case_rows_are_not_linked_and_duplicate_rows_are_kept_once(spark):
    rows = [
        *make_edge_case_rows(),
        (None, make_edge_case_rows()[-1][1], "en"),
        (9008, make_edge_case_rows()[-1][1].upper(), "en"),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    result_df = find_near_duplicates(docs_df)
    assert result_df.count() == len(rows)
    assert collect_row_counts(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == {(9008, 9007): 1}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(
        deduplicated_df, "doc_id", "text", "lang"
    ) == dict.fromkeys(rows[:-1], 1)


def test_id_with_two_texts_is_linked_through_both(spark):
    words_a, words_b = (generate_random_words(seed, 100) for seed in "ab")
    texts = [
        (5, words_a),
        (5, words_b),
        (2, words_a + ["more"]),
        (9, words_b + ["more"]),
        (7, words_a[:50]),
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, [(n, " ".join(words)) for n, words in texts])
    )
    assert collect_row_counts(result_df, "doc_id", "component_id") == {
        (5, 2): 2,
        (2, 2): 1,
        (9, 2): 1,
        (7, 7): 1,
    }


def test_keeps_all_duplicate_rows_with_null_id(spark):
    assert (
        drop_near_duplicates(
            make_documents_df(spark, [(None, "a b"), (1, "a b")] * 2)
        ).count()
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_layout_radius_increases_as_threshold_decreases():
    assert [choose_layout(percent).radius for percent in (100, 85, 80)] == [0, 25, 45]
    with pytest.raises(ValueError):
        choose_layout(0)


@parametrize_scales
def test_groups_match_reference_sql_on_sample_data(spark, data_folders, scale):
    data_dir = data_folders[scale]
    actual = jobs.near_duplicate_groups(spark, data_dir).toArrow()
    assert_equals_sql(
        actual, connect_duckdb(data_dir), build_sql("near_duplicate_groups")
    )
