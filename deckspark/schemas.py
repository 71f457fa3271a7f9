"""Schemas of the input tables and of the records that jobs exchange."""

SHEET_CELLS = tuple(f"col_{letter}" for letter in "abcdefghijklm")

# The nine columns of a decklist file, in file order: column name, header text and type.
DECKLIST_LAYOUT = (
    ("qty", "Qty", "int"),
    ("card", "Card", "string"),
    ("sideboard", "Sideboard", "int"),
    ("companion", "Companion", "boolean"),
    ("player_name", "Player_Name", "string"),
    ("player_id", "Player_Id", "bigint"),
    ("tournament_name", "Tournament_Name", "string"),
    ("tournament_number", "Tournament_Number", "string"),
    ("player_username", "Player_Username", "string"),
)
DECKLIST_COLUMNS = tuple(name for name, _, _ in DECKLIST_LAYOUT)
DECKLIST_RECORD_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, _, dtype in DECKLIST_LAYOUT
)

LINE_COLUMNS = ("deck_id", "pos", *DECKLIST_COLUMNS)
CARD_LINE_SCHEMA = f"deck_id string, pos int, {DECKLIST_RECORD_SCHEMA}"

TABLE_SCHEMAS = {
    "deck_lines": f"{CARD_LINE_SCHEMA}, submitted_at timestamp",
    "deck_pages": "deck_id string, fetched_at timestamp, html string",
    "sheet_rows": "sheet_id string, tab_index int, tab_name string, row_num int, "
    + ", ".join(f"{cell} string" for cell in SHEET_CELLS),
    "decklist_files": "file_name string, csv_text string",
    "match_reports": "report_id bigint, match_id bigint, tournament_number string, "
    "round_name string, player_1 string, player_2 string, result_text string, "
    "reported_at timestamp",
    "id_registry": "player_id bigint, username string",
    "id_candidates": "new_id bigint, player_name string, username string",
    "tournaments": "tournament_number string, game_format string, starts_on date",
    "deck_labels": "deck_id string, archetype string",
    "card_catalog": "card string, card_type string, max_copies int",
    "card_swaps": "swap_id bigint, deck_id string, card_out string, card_in string, "
    "swapped_at timestamp",
}
