"""Tests for page parsing, using handwritten synthetic pages. Some are deliberately malformed."""

import os
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deckspark.jobs import steps
from deckspark.jobs import pages as jobs
from deckspark.operators import pages
from deckspark.operators.page_parsing import parse_pages
from deckspark.plans import joins, staging
from deckspark.sources.pages import read_deck_pages
from deckspark.sources.tables import open_table
from tests.support import (
    AUTHOR_TEMPLATE,
    TOURNAMENT_TEMPLATE,
    render_card_row,
    render_cell,
    make_df,
    make_line,
    make_timestamp,
    render_page,
    collect_row_counts,
    render_section,
    write_tables,
)

COMPANION_CARD = "Owl, the Guide"
MAIN = render_section("Main", "7 cards", (4, "Red Bolt"), (3, "Blue Ring"))
AUTHOR_HTML = AUTHOR_TEMPLATE.format(player="Ann", username="ann01")
TOURNAMENT_HTML = TOURNAMENT_TEMPLATE.format(name="Cup", number="7")
PROFILE_LINK = '<a href="/Profile/Index/u">N</a>'


def render_companion_deck(sideboard_count="3 cards"):
    sideboard = render_section(
        "Sideboard", sideboard_count, (2, "Red Bolt"), (1, COMPANION_CARD)
    )
    return render_page(
        render_section("Companion", "1 cards", (1, COMPANION_CARD)) + MAIN + sideboard
    )


def make_pages_df(spark, html_by_id):
    return make_df(
        spark,
        "deck_pages",
        [
            (str(deck_id), make_timestamp(), html)
            for deck_id, html in html_by_id.items()
        ],
    )


def test_page_parses_to_flagged_lines_with_header_and_min_player_id(spark):
    registry_df = make_df(
        spark,
        "id_registry",
        [(9, "ann01"), (8, "ann01"), (1, "Ann01"), (None, "ann01")],
    )
    header = ("Ann O'Neil", 8, "Spring Open", "700", "ann01")
    assert sorted(
        collect_row_counts(
            pages.build_decklists(
                make_pages_df(spark, {1: render_companion_deck()}), registry_df
            )
        )
    ) == [
        ("1", 0, 1, COMPANION_CARD, 0, True, *header),
        ("1", 1, 4, "Red Bolt", 0, False, *header),
        ("1", 2, 3, "Blue Ring", 0, False, *header),
        ("1", 3, 2, "Red Bolt", 1, False, *header),
        ("1", 4, 1, COMPANION_CARD, 1, False, *header),
    ]


def test_sideboard_is_counted_back_from_the_end(spark):
    expected = {0: [], 1: [4], 2: [3, 4], 4: [2, 3, 4], 12: range(5), 23: range(5)}
    decks = {count: render_companion_deck(count) for count in expected}
    decks["unpaired"] = render_companion_deck().replace(
        "</table>", render_cell("card-quantity", 2)
    )
    expected["unpaired"] = [4]
    sideboard_df = pages.build_decklists(make_pages_df(spark, decks)).filter(
        "sideboard = 1"
    )
    assert set(collect_row_counts(sideboard_df, "deck_id", "pos")) == {
        (str(deck_id), pos)
        for deck_id, positions in expected.items()
        for pos in positions
    }


def test_rejection_reason_is_first_failed_validation(spark):
    cases = [
        (None, "no_html"),
        ("", "no_html"),
        (" ", "no_player"),
        (f"<!-- {AUTHOR_HTML} -->{TOURNAMENT_HTML}{MAIN}", "no_player"),
        (render_page(MAIN, username=""), "no_player"),
        (
            AUTHOR_HTML + TOURNAMENT_HTML.replace("mr-3", "mr-3 wide") + MAIN,
            "no_tournament",
        ),
        (
            render_page(
                MAIN + render_cell("card-name", "bare") + render_card_row("x", "A")
            ),
            "bad_card",
        ),
        (render_page(MAIN + render_card_row("4.0", "A")), "bad_quantity"),
        (render_page(MAIN + render_card_row("4&nbsp;", "A")), "bad_quantity"),
        (render_page(render_card_row(4, "A")), "bad_section"),
        (render_page(render_section("Main", " 7", (4, "A"))), "bad_section"),
        (render_page(MAIN + render_cell("section-label", "Sideboard")), "bad_section"),
        (
            render_page(
                render_section("Main", 4)
                + f"<SCRIPT type=x>{render_card_row(4, 'A')}</SCRIPT >"
            ),
            "no_cards",
        ),
        (render_page(MAIN + render_cell("section-quantity", "spare")), None),
        (render_page(MAIN + render_card_row("\n &#52; ", "A")), None),
        (
            f"{AUTHOR_HTML}{TOURNAMENT_HTML}{MAIN}<!-- never closed {render_card_row('x', 'A')}",
            None,
        ),
        (AUTHOR_HTML + TOURNAMENT_HTML + MAIN[:-20], None),
    ]
    parsed_df = parse_pages(
        make_pages_df(spark, {n: html for n, (html, _) in enumerate(cases)})
    )
    assert dict(list(collect_row_counts(parsed_df, "deck_id", "reason"))) == {
        str(index): reason for index, (_, reason) in enumerate(cases)
    }


def test_player_is_extracted_only_from_link_in_first_author_element(spark):
    author_class = "decklist-card-title-author"
    link_inside = [
        f'<div class="{author_class}"><div><div>x</div></div><img src="a>b">{PROFILE_LINK}</div>',
        f"<P title='a > b' CLASS = 'x {author_class}'><A HREF='/Profile/Index/u'><b>N</b></A></P>",
        f'<b class={author_class}><abbr>by</abbr><a data-href="/Index/no" href=/Index/u>N</a></b>',
        f'<i data-class="{author_class}"></i><i class="{author_class}s"></i><i class="{author_class} y">{PROFILE_LINK}</i>',
    ]
    link_outside = [
        f'{PROFILE_LINK}<span class="{author_class}">nobody</span>{PROFILE_LINK}',
        f'<span class="{author_class}"></span><span class="{author_class}">{PROFILE_LINK}</span>',
        f'<div class="{author_class}"><div></div></div><div>{PROFILE_LINK}</div>',
    ]
    players_df = pages.extract_players(
        make_pages_df(spark, {html: html for html in link_inside + link_outside})
    )
    assert set(collect_row_counts(players_df.drop("fetched_at"))) == {
        *((html, "N", "u") for html in link_inside),
        *((html, None, None) for html in link_outside),
    }


def test_html_entities_are_decoded_once_and_whitespace_is_preserved(spark):
    body = render_section(" A&amp;amp;B &eacute;&#x1F3B2;&apos; ", "15", (4, "x"))
    body += render_section("Sideboard", "0 x")
    sections_df = pages.extract_sections(
        make_pages_df(spark, {1: render_page(render_card_row(9, "before") + body)})
    )
    assert sorted(
        collect_row_counts(
            sections_df, "section_pos", "label", "section_qty", "listed_qty"
        )
    ) == [
        (0, " A&amp;B é🎲' ", 15, 4),
        (1, "Sideboard", 0, 0),
    ]


def test_large_page_is_parsed_without_truncation(spark):
    filler = f"<!--{'-<' * 100_000}--><td>{'<p>remark</p>' * 50_000}</td>"
    body = filler + render_section("Main", 1, *((1, f"Card {n}") for n in range(3000)))
    lines_df = pages.build_decklists(make_pages_df(spark, {1: render_page(body)}))
    assert collect_row_counts(lines_df, "sideboard") == {(0,): 2999, (1,): 1}


@given(
    st.lists(
        st.lists(st.tuples(st.integers(-9, 99), st.text(min_size=1)), min_size=1),
        min_size=8,
    )
)
def test_rendered_decks_round_trip(spark, decks):
    html_by_id = {
        n: render_page(render_section("Main", 0, *lines), lines[0][1])
        for n, lines in enumerate(decks)
    }
    lines_df = pages.build_decklists(make_pages_df(spark, html_by_id))
    assert set(
        collect_row_counts(lines_df, "deck_id", "pos", "qty", "card", "player_name")
    ) == {
        (str(n), pos, *line, deck[0][1])
        for n, deck in enumerate(decks)
        for pos, line in enumerate(deck)
    }


def test_ingests_html_folder_and_quarantines_invalid_pages(spark, tmp_path):
    source = tmp_path / "pages é"
    output = str(tmp_path / "out")
    (source / "later").mkdir(parents=True)
    files = {
        "1 é.html": render_page(MAIN),
        "later/1 é.html": render_companion_deck(),
        "2.htm": "Oops",
        "x.txt": "no",
    }
    files |= {"3.html": "", "_4.html": render_page(MAIN)}
    for mtime, (name, text) in enumerate(files.items()):
        (source / name).write_text(text)
        os.utime(source / name, (mtime, mtime))
    assert read_deck_pages(spark, str(source)).count() == 5
    for _ in range(2):
        lines_df = jobs.deck_page_ingest(spark, str(source), output)
        assert collect_row_counts(lines_df, "deck_id") == {("1 é",): 5}
    quarantine_df = open_table(spark, f"{output}/page_quarantine").read()
    assert collect_row_counts(quarantine_df, "deck_id", "reason", "html") == {
        ("2", "no_player", "Oops"): 1,
        ("3", "no_html", None): 1,
        ("_4", "hidden_file", None): 1,
    }


def test_quantity_without_a_card_counts_towards_the_sideboard_in_every_job(
    spark, tmp_path
):
    html = render_page(
        MAIN
        + render_section("Sideboard", 3, (1, "Owl"))
        + render_cell("card-quantity", 2)
    )
    source = write_tables(tmp_path, deck_pages=[("1", make_timestamp(), html)])
    for job in steps.flag_sideboard, steps.build_decklists:
        assert set(collect_row_counts(job(spark, source), "pos", "sideboard")) == {
            (0, 0),
            (1, 0),
            (2, 1),
        }


@pytest.mark.parametrize("job", [jobs.deck_revision_diff])
def test_pages_are_parsed_before_any_join_shuffles_them(
    spark, data_folders, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    execution = job(spark, data_folders["sf0.001"])._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning", plan
    )
    assert shuffle_inputs and not any("html" in columns for columns in shuffle_inputs)


def shuffled_bytes(plan) -> int:
    """Return the total uncompressed shuffle write size of an executed physical plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if node_name == "Exchange" else 0
    )
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return node_bytes + sum(map(shuffled_bytes, children))


@pytest.mark.parametrize(
    "sieve_words, most_shuffled", [(1, 1.1), (512, 0.1), (2**20, 0.001)]
)
def test_page_lookup_by_id_avoids_shuffling_html(
    spark, configure, monkeypatch, sieve_words, most_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(staging, "LARGEST_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    columns = (
        "string(id % 3000) AS deck_id",
        "id",
        "repeat(md5(string(id)), 200) AS html",
    )
    pages_df = spark.range(4000).selectExpr(*columns)
    ids_df = spark.range(8000).selectExpr(
        "nullif(string(id % 2000 * 2), '0') AS deck_id"
    )
    matched_df = pages.pages_for_ids(ids_df, pages_df)
    assert matched_df.columns == pages_df.columns
    assert sorted(row.id for row in matched_df.collect()) == [
        n for n in range(0, 4000, 2) if n % 3000
    ]
    shuffled_fraction = shuffled_bytes(
        matched_df._jdf.queryExecution().executedPlan()
    ) / (4000 * 6400)
    assert (sieve_words == 1) * 0.9 <= shuffled_fraction <= most_shuffled


def test_nested_tables_and_irregular_markup_parse_same_as_plain_page(spark):
    empty_table = "<table><tr><td></td></tr></table>"
    cell_tag_end = '-cell">'
    nested_table = empty_table.replace(
        "<td>", f"<td>{empty_table.replace('<td>', f'<td>{empty_table}')}"
    )
    plain_html = render_companion_deck()
    uppercase_html = re.sub(
        r"</?\w+",
        lambda tag: tag[0].upper(),
        plain_html.replace(cell_tag_end, cell_tag_end + empty_table),
    )
    wrapped_html = plain_html.replace(
        '<a href="/c"', '<table id="t"><tr><td><a href="/c"'
    )
    variants = [
        plain_html,
        re.sub(r'class="(.*?)"', r"class='\1'", uppercase_html),
        plain_html.replace(cell_tag_end, cell_tag_end + nested_table + empty_table),
        wrapped_html.replace("</a></td>", "</a></td></tr></table></td>"),
        plain_html.replace("<table>", "<table><tr><td><table>").replace(
            "</body>", "</table></body>"
        ),
        plain_html.replace("</td>", ""),
    ]
    lines_df = pages.build_decklists(make_pages_df(spark, dict(enumerate(variants))))
    counts = collect_row_counts(lines_df.drop("deck_id"))
    assert len(counts) == 5 and set(counts.values()) == {len(variants)}


def test_upsert_replaces_whole_decks_and_recovers_after_interruption(
    spark, tmp_path, stop_at_write
):
    lines = [
        make_line(deck_id, pos, "Old", submitted_at=make_timestamp(pos))
        for deck_id in "ab"
        for pos in range(3)
    ]
    fetched_pages = [
        ("a", make_timestamp(3), render_page(MAIN)),
        ("b", make_timestamp(2), render_page(MAIN)),
        ("c", make_timestamp(), render_page(MAIN)),
    ]
    source = write_tables(tmp_path / "in", deck_lines=lines, deck_pages=fetched_pages)
    output = str(tmp_path / "out")
    with stop_at_write(2):
        jobs.deck_lines_upsert(spark, source, output)
    partial_df = open_table(spark, f"{output}/merged_lines").read()
    assert collect_row_counts(partial_df, "deck_id", "origin") == {
        ("a", "stored"): 3,
        ("b", "stored"): 3,
    }
    for _ in range(2):
        assert collect_row_counts(
            jobs.deck_lines_upsert(spark, source, output), "deck_id", "origin"
        ) == {
            ("a", "page"): 2,
            ("b", "stored"): 3,
            ("c", "page"): 2,
        }
