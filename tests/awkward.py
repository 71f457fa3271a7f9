"""Small synthetic edge-case tables that satisfy their key constraints but few others.

Decks span tournaments, accounts and months; timestamps tie and fall on calendar boundaries; names
are empty, padded, quoted, very long, or contain line breaks; pages and files are deliberately
corrupted.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

from deckspark.schemas import DECKLIST_LAYOUT
from tests.support import (
    render_card_row,
    render_cell,
    make_timestamp,
    render_page,
    render_section,
    make_tab,
)

NAMES = ["Ann", "Anna", "Bo", "Cy", "Di", "Guest"]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "Ann ",
        " Ann",
        "ann",
        "Ann!",
        "???",
        "!!!",
        "NA",
        "李 雷",
        "🎲",
        "Ｚ",
    ),
    *("José O'Neil", "José", 'Q "x", y', "a\nb", "a\r\nb", "a\rb", "#a\\", "é" * 150),
]
CARDS = [
    "Red Bolt",
    "Blue Ring",
    "Owl, the Guide",
    "Fire & Ice",
    "12 Bells",
    "Zed",
    "Elm",
    "Oak",
]
EDGE_CASE_CARDS = [
    *(
        None,
        "",
        "red bolt",
        "Red Bolt ",
        "Red Blot",
        "Rd Bolt",
        "Blue Rings!!",
        "NA",
        "Öak",
        "E",
    ),
    *('"Quoted" Card', "🎲 Die", "Ｚed", "a&amp;b", "<b>"),
]
ACCOUNTS = ["ann01", "Ann01", "bo", "cy", "di", "ed", "flo", "a/b", "", None]
IDS = [
    1_000_000_001,
    1_000_000_002,
    1_999_999_999,
    1_000_000_000,
    2_000_000_000,
    -5,
    None,
]
TOURNAMENTS = ["250", "250", "250", "7", "007", "9", "", "a/b=c %41", "n" * 300]
NUMERIC_STRINGS = [
    "",
    " 21 ",
    "+19",
    "-3",
    "19.0",
    "DQ",
    "4x",
    "٣",
    "\t7\n",
    "2147483648",
    "007",
    " ",
]
TIMESTAMPS = [
    datetime(*day, tzinfo=UTC) + timedelta(microseconds=offset)
    for day in [(1969, 12, 29), (2024, 1, 1), (2024, 1, 8), (2024, 4, 1)]
    for offset in (-1, 0, 3_600_000_000, 14_400_000_000)
]


class _RandomDataGenerator(random.Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate=0.2):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def name(self):
        return self.mostly(NAMES, EDGE_CASE_NAMES, 0.35)

    def card(self):
        return self.mostly(CARDS, EDGE_CASE_CARDS)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def result(self, player_1, player_2):
        typical_values = [
            f"{player_1} won 2-1-0",
            f"{player_2} won 2-0-1",
            "0-0-3 Draw",
        ]
        edge_cases = [
            None,
            "",
            "1-1-1 Draw",
            f"{player_1} lost",
            f"{player_2} won 12-0-0",
            f"{player_1} won 2-1-0\n",
        ]
        if not player_2 or self.random() < 0.05:
            return self.mostly([f"{player_1} was awarded a bye"], typical_values)
        return self.mostly(typical_values, edge_cases)


def _generate_deck_lines(rng):
    def make_deck_metadata():
        return {
            "player_name": rng.name(),
            "player_id": rng.mostly([None], IDS, 0.1),
            "tournament_name": rng.name(),
            "tournament_number": rng.choice(TOURNAMENTS),
            "player_username": rng.choice(ACCOUNTS),
            "submitted_at": rng.choice(TIMESTAMPS),
        }

    def make_card_lines():
        return [
            {
                "qty": rng.mostly([1, 2, 4, 20], [None, 0, -1, 70], 0.1),
                "card": rng.card(),
                "sideboard": rng.mostly([0, 0, 0, 1], [None, 2], 0.05),
                "companion": rng.mostly([False], [None, True, True], 0.1),
            }
            for _ in range(rng.randint(1, 14))
        ]

    line_defaults = {"qty": 4, "sideboard": 0, "companion": False}
    shared_decklists = [
        make_card_lines(),
        [line_defaults | {"card": card} for card in CARDS[:5]],
        [line_defaults | {"card": None}],
    ]
    rows = [
        line_defaults
        | make_deck_metadata()
        | {"deck_id": "bulk", "pos": 0, "qty": 20_001, "card": "Oak"}
    ]
    for deck_number in range(90):
        deck_metadata = make_deck_metadata()
        start_pos = rng.mostly([0], [-3, 996])
        for pos, line in enumerate(
            rng.mostly([make_card_lines()], shared_decklists, 0.4), start_pos
        ):
            line_key = {"deck_id": str(deck_number or ""), "pos": pos}
            rows.append(
                line_key
                | line
                | rng.mostly([deck_metadata], [make_deck_metadata()], 0.08)
            )
    return rng.with_repeats(rows)


def _generate_page(rng):
    def make_section(label):
        lines = [
            (rng.mostly([1, 2, 4], [0, -1, " 3\n"]), rng.card() or "Elm")
            for _ in range(3)
        ]
        total_qty = sum(int(qty) for qty, _ in lines)
        return render_section(
            label,
            rng.mostly([f"{abs(total_qty)}&nbsp;cards"], ["0", "2", "99 x"]),
            *lines,
        )

    labels = rng.mostly(
        [["Main", "Sideboard"], ["Companion", "Main", "Sideboard"]],
        [
            ["Main"],
            ["Main", "Companion", "Sideboard"],
            ["Companion ", "A &amp; B", "A &amp; B"],
        ],
        0.4,
    )
    edge_case_fragments = [
        render_cell("card-quantity", 2),
        render_cell("card-name", '<a href="/c">Lone</a>'),
        render_cell("card-name", "no link"),
        render_cell("section-label", "Uncounted"),
        render_cell("section-quantity", "spare"),
        render_section("Sideboard", "some"),
        render_section("Sideboard", "99999999999"),
        render_card_row("4x", "Elm"),
        f"<!-- {render_card_row(9, 'Hidden')} -->",
        f"<script>{render_card_row(9, 'Hidden')}</script>",
    ]
    body = "".join(map(make_section, labels)) + rng.mostly(
        [""], edge_case_fragments, 0.4
    )
    player = rng.name() or ""
    username = rng.mostly(ACCOUNTS[:4], ACCOUNTS) or ""
    page_html = render_page(
        body, player, username, 'Cup, "One"\nTwo', rng.mostly(["7", "007"], ["x"], 0.05)
    )
    return rng.mostly(
        [page_html],
        [None, "", "<h1>Error</h1>", render_page(render_section("Main", 0))],
        0.15,
    )


def _generate_deck_pages(rng):
    fetches = sorted(
        {(str(rng.randint(70, 110)), rng.choice(TIMESTAMPS)) for _ in range(110)}
    )
    return rng.with_repeats([(*fetch, _generate_page(rng)) for fetch in fetches])


def _generate_sheet_rows(rng):
    def make_match_row():
        player_1 = rng.name()
        player_2 = rng.mostly([rng.name()], [None, ""], 0.15)
        number = rng.mostly(["7"], NUMERIC_STRINGS)
        return (
            number,
            rng.choice(["1", "2", "", None]),
            player_1,
            player_2,
            rng.result(player_1, player_2),
        )

    def make_standing_row():
        return rng.name(), rng.mostly(
            ["0", "3", "18", "19", "24"], [None, *NUMERIC_STRINGS], 0.4
        )

    def make_deck_name_row():
        return rng.name(), rng.choice(["Burn", " burn ", "BURN", "Ölm", " ", "", None])

    def make_deck_id_row():
        edge_cases = ["#N/A", "N/A", "NA", "ERROR", "#REF!", "n/a", " 75", "", None]
        return (rng.mostly([str(rng.randint(70, 115))], edge_cases, 0.3),)

    points_tab = ("Player Results", "ij", make_standing_row)
    results_tab = ("Results", "abcde", make_match_row)
    names_tab = ("Deck Breakdown", "ab", make_deck_name_row)
    ids_tab = ("Links / a=b: 100%", "m", make_deck_id_row)
    sheets = {
        "s1": [points_tab, names_tab, results_tab, ids_tab],
        "007": [names_tab, points_tab, results_tab, ids_tab, ids_tab],
        "7": [points_tab, points_tab, results_tab, names_tab, ids_tab],
        "": [("player results", "ij", make_standing_row), ids_tab],
        "é ü": [points_tab, ids_tab, results_tab, ("", "ab", make_deck_name_row)],
    }
    return [
        row
        for sheet_id, tabs in sheets.items()
        for tab_index, (tab_name, column_letters, make_row) in enumerate(tabs)
        for row in make_tab(
            sheet_id,
            tab_index,
            tab_name,
            column_letters,
            rng.with_repeats([make_row() for _ in range(20)]),
        )
    ]


def _generate_decklist_files(rng):
    columns = [column for _, column, _ in DECKLIST_LAYOUT]

    def make_csv(header, line_terminator):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_terminator)
        writer.writerow(header)
        for _ in range(40):
            field_values = {
                "Qty": rng.mostly(["4"], NUMERIC_STRINGS),
                "Card": rng.card(),
                "Sideboard": rng.mostly(["0", "1"], NUMERIC_STRINGS),
                "Companion": rng.mostly(
                    ["False", "0"], ["TRUE", "1", "fAlse", " true", "", "t"]
                ),
                "Player_Id": rng.choice(NUMERIC_STRINGS),
            }
            record = [
                field_values.pop(column, None) if column in field_values else rng.name()
                for column in header
            ]
            malformed_records = [
                header,
                record[1:],
                [*record, ""],
                [],
                [""] * len(header),
            ]
            writer.writerows(
                [rng.mostly([record], malformed_records)] * rng.randint(1, 3)
            )
        return buffer.getvalue()

    return [
        ("plain.csv", make_csv(columns, "\n")),
        ("windows.csv", "\ufeff" + make_csv(columns, "\r\n")),
        ("late header.csv", "\n\r\n" + make_csv(columns[::-1], "\n").rstrip("\n")),
        ("indexed, twice.csv", make_csv(["", *columns, "Card"], "\n")),
        ("narrow.csv", make_csv(columns[1:5], "\n")),
        ("too narrow.csv", make_csv(columns[:3], "\n")),
        ("header only.csv", ",".join(columns)),
        ("mark only.csv", "\ufeff"),
        ("empty.csv", ""),
        ("null.csv", None),
    ]


def _generate_match_reports(rng):
    def make_report(report_id):
        player_1 = rng.name()
        player_2 = rng.mostly([rng.name()], [None, ""], 0.1)
        tournament_and_round = rng.choice(TOURNAMENTS), rng.choice(["1", "", None])
        result_and_timestamp = rng.result(player_1, player_2), rng.choice(TIMESTAMPS)
        return (
            report_id,
            rng.randint(-20, 400),
            *tournament_and_round,
            player_1,
            player_2,
            *result_and_timestamp,
        )

    return rng.with_repeats([make_report(report_id) for report_id in range(-10, 500)])


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate every input table as a list of rows, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    chained_id_pairs = [
        (1_500_000_000 + (i + 1) // 2, f"link{i // 2 * 7 % 20}") for i in range(40)
    ]
    random_id_pairs = [(rng.choice(IDS), rng.choice(ACCOUNTS[3:])) for _ in range(10)]
    return {
        "deck_lines": _generate_deck_lines(rng),
        "deck_pages": _generate_deck_pages(rng),
        "sheet_rows": _generate_sheet_rows(rng),
        "decklist_files": _generate_decklist_files(rng),
        "match_reports": _generate_match_reports(rng),
        "id_registry": rng.with_repeats(
            [
                *chained_id_pairs,
                *random_id_pairs,
                (None, None),
                (None, None),
                (None, "x"),
            ]
        ),
        "id_candidates": rng.with_repeats(
            [(rng.choice([*IDS, 77]), rng.name(), rng.name()) for _ in range(20)]
        ),
        "tournaments": [
            ("250", "Daybreak", date(2023, 7, 1)),
            ("7", "Daybreak", None),
            ("007", None, date(2024, 1, 1)),
            ("", "", None),
            ("unplayed", "Thrift", date(2024, 2, 29)),
        ],
        "deck_labels": [
            (str(n), rng.choice(["Burn", "burn", "Owls", ""])) for n in range(1, 70)
        ],
        "card_catalog": [
            (
                card,
                rng.choice(["Unit", "Spell"]),
                None if card == "Oak" else rng.choice([1, 4]),
            )
            for card in [*CARDS[1:], "Red Bolt", "RED BOLT", "Ox", "🎲 Dice"]
        ],
        "card_swaps": rng.with_repeats(
            [
                (n, str(n % 70), *rng.choices([*CARDS, None], k=2), make_timestamp(n))
                for n in range(200)
            ]
        ),
    }
