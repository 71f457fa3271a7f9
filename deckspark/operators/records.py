"""Parse decklist CSV text into typed records, with a reject reason for invalid files and records."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from deckspark.functions.arrays import let, map_runs
from deckspark.functions.delimited import (
    csv_fields,
    split_csv_records,
    has_closed_quotes,
    first_csv_record,
)
from deckspark.functions.text import empty_to_null, to_boolean, to_integer
from deckspark.plans.joins import attach
from deckspark.plans.ordered import with_previous, with_preceding_sum
from deckspark.plans.staging import with_columns_evaluated_once, materialize, release
from deckspark.schemas import DECKLIST_COLUMNS, DECKLIST_LAYOUT

# Columns a file must have to be usable in reports or exports.
REQUIRED_HEADERS = ("Card", "Sideboard", "Companion", "Player_Name")

LINES_PER_BLOCK = 5_000

RECORD_POSITION_COLUMNS = ("file_name", "record_no")


def _concat_text_in_order(*order: str) -> Column:
    ordered = sort_array(collect_list(struct(*order, "text")))
    return array_join(ordered["text"], "").alias("text")


def _assign_part_numbers(
    block_metadata: DataFrame, file_key: list[str], order: list[str]
) -> DataFrame:
    """Assign each block a ``part`` number, starting a new part wherever no quoted field is open.

    ``if_closed`` and ``if_open`` say whether a block ends inside a quoted field for each possible
    starting state. A block therefore sets, preserves or toggles the quote state, and a prefix
    scan recovers the actual state.
    """
    toggle = (col("if_closed") & ~col("if_open")).cast("int")
    block_metadata = with_preceding_sum(
        block_metadata, file_key, order, toggle, "flips"
    )
    has_odd_toggles = (col("flips") + toggle) % 2 == 1
    base_state = when(
        col("if_closed") == col("if_open"), col("if_open") != has_odd_toggles
    )
    block_metadata = with_previous(
        block_metadata.withColumn("settled", base_state),
        file_key,
        order,
        "settled",
        "was",
    )
    ends_part = coalesce("settled", "was", lit(False)) == has_odd_toggles
    parts = with_preceding_sum(
        block_metadata, file_key, order, ends_part.cast("int"), "part"
    )
    return parts.select(*file_key, *order, "part")


def group_lines_into_parts(lines: DataFrame) -> DataFrame:
    """Regroup the lines of large files into small CSV chunks: ``file_name, skipped, csv_text``.

    ``lines`` has ``file_name, text``, ordered by ``split, at``. Lines are grouped into blocks, and
    a block that ends inside a quoted field is merged with the next. Each later part gets a copy
    of the header and, in ``skipped``, the number of data records that precede it in the file.
    """
    file_key = ["file_name"]
    order = ["split", "block"]
    text = col("text")
    blocks = materialize(
        lines.withColumn("text", concat("text", lit("\n")))
        .groupBy(*file_key, "split", floor(col("at") / LINES_PER_BLOCK).alias("block"))
        .agg(_concat_text_in_order("at"))
        .withColumn("if_closed", ~has_closed_quotes(text))
        .withColumn("if_open", ~has_closed_quotes(concat(lit('"'), text)))
    )
    parts = materialize(
        blocks.join(
            _assign_part_numbers(blocks.drop("text"), file_key, order),
            [*file_key, *order],
        )
        .groupBy(*file_key, "part")
        .agg(_concat_text_in_order(*order))
        .withColumns(
            {
                "opening": first_csv_record(text),
                "records": size(split_csv_records(text)),
            }
        )
    )
    release(blocks)
    part_metadata = with_preceding_sum(
        parts.drop("text"), file_key, ["part"], col("records"), "before"
    )
    leading_parts = part_metadata.filter(col("before") == 0)
    headers = leading_parts.groupBy(*file_key).agg(F.max("opening").alias("header"))
    part_headers = attach(
        part_metadata.select(*file_key, "part", "before"), headers, file_key
    )
    needs_header = col("before") > 0
    is_blank_file_placeholder = col("header").isNull() & (col("part") == 0)
    return (
        parts.join(part_headers, [*file_key, "part"])
        .filter((col("records") > 0) | is_blank_file_placeholder)
        .select(
            *file_key,
            when(needs_header, col("before") - 1).alias("skipped"),
            concat_ws("\n", when(needs_header, col("header")), text).alias("csv_text"),
        )
    )


def _cast_field(field: Column, kind: str) -> Column:
    if kind == "string":
        return empty_to_null(field)
    return to_boolean(field) if kind == "boolean" else to_integer(field, kind)


def _parse_headers(files: DataFrame) -> DataFrame:
    """Add each file's records, header fields, decklist column indices and file-level reject reason."""
    text = coalesce("csv_text", lit(""))
    files = with_columns_evaluated_once(files, records=split_csv_records(text))
    files = with_columns_evaluated_once(files, header=csv_fields(get("records", 0)))
    missing_headers = array_except(lit(list(REQUIRED_HEADERS)), "header")
    reject_reason = (
        when(col("hidden"), "hidden_file")
        .when(size("records") == 0, "empty_file")
        .when(size(missing_headers) > 0, "missing_column")
    )
    column_indices = [
        array_position("header", header_name).cast("int") - 1
        for _, header_name, _ in DECKLIST_LAYOUT
    ]
    return files.withColumns({"fault": reject_reason, "places": array(*column_indices)})


def _run_length_encode_records(files: DataFrame) -> DataFrame:
    """Return one row per run of identical data records; a rejected file yields only its header."""
    is_valid_file = col("fault").isNull()
    data_records = F.slice("records", 2, size("records"))
    records_to_encode = when(is_valid_file, data_records).otherwise(
        array(get("records", 0))
    )

    def encode_runs(records: Column) -> Column:
        def build_run(start: Column, length: Column) -> Column:
            return struct(
                (start + is_valid_file.cast("int") + zeroifnull("skipped")).alias(
                    "record_no"
                ),
                length.alias("repeats"),
                get(records, start).alias("record"),
            )

        return map_runs(records, operator.eq, build_run)

    runs = inline(let(records_to_encode, encode_runs))
    valid_or_first_parts = files.filter(is_valid_file | col("skipped").isNull())
    return valid_or_first_parts.select("file_name", "header", "places", "fault", runs)


def parse_decklist_files(files: DataFrame) -> DataFrame:
    """Parse ``file_name, csv_text`` rows into typed columns, using each file's own header.

    Files have one record per physical card, so identical records occur in runs. Each run is parsed
    once into one row: ``record_no`` is its start position in the file (the header is 0), and
    ``repeats`` is its length, which reports can use as a weight. ``reason`` is null for a valid
    run, and otherwise ``hidden_file``, ``empty_file``, ``missing_column``, ``repeated_header`` or
    ``field_count``. The raw text is retained in ``record`` only for rejected runs.
    """
    defaults = {"hidden": lit(False), "skipped": lit(None).cast("bigint")}
    files = files.withColumns(
        {name: value for name, value in defaults.items() if name not in files.columns}
    )
    runs = with_columns_evaluated_once(
        _run_length_encode_records(_parse_headers(files)),
        fields=csv_fields(col("record")),
    )
    reason = coalesce(
        "fault",
        when(size("fields") != size("header"), "field_count"),
        when(col("fields") == col("header"), "repeated_header"),
    )
    typed_columns = (
        _cast_field(get("fields", get("places", index)), data_type).alias(name)
        for index, (name, _, data_type) in enumerate(DECKLIST_LAYOUT)
    )
    rejected_record = when(col("reason").isNotNull(), col("record")).alias("record")
    runs = runs.withColumn("reason", reason)
    return runs.select(
        *RECORD_POSITION_COLUMNS, "repeats", "reason", rejected_record, *typed_columns
    )


def get_accepted_runs(parsed: DataFrame) -> DataFrame:
    """Return the valid runs, each representing ``repeats`` identical records."""
    return parsed.filter(col("reason").isNull()).drop("record", "reason")


def _explode_runs(runs: DataFrame) -> DataFrame:
    record_numbers = sequence("record_no", col("record_no") + col("repeats") - 1)
    return runs.withColumn("record_no", explode(record_numbers))


def get_accepted_records(parsed: DataFrame, numbered: bool = False) -> DataFrame:
    """Return one typed row per valid record, including ``record_no`` if ``numbered`` is true."""
    records = _explode_runs(get_accepted_runs(parsed))
    return records.select(
        *(RECORD_POSITION_COLUMNS if numbered else ["file_name"]), *DECKLIST_COLUMNS
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected file or record, with its raw text and reason."""
    rejected = _explode_runs(parsed.filter(col("reason").isNotNull()))
    return rejected.select(*RECORD_POSITION_COLUMNS, "reason", "record")
