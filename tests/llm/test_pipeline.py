"""Test the five-stage pipeline end to end on synthetic cases and against Python references."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from deckspark.llm.corpus import TABLE_SCHEMAS, tokenizer_path
from deckspark.llm.jobs import PIECE_MODEL, document_quality
from deckspark.plans import staging
from deckspark.session import SMALL_BUFFER_CONF
from tests.llm.support import (
    make_edge_case_rows,
    generate_prose,
    read_test_table,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import reference_leaks
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_near_dedup import reference_duplicate_groups
from tests.support import make_arrow_table, make_df

PASSAGE = generate_prose("passage", 60)
ITEM = generate_prose("item", 30)


def write_data_folder(data_dir, rows):
    documents = [(n, text, lang, "made up", len(text or "")) for n, text, lang in rows]
    for name, table_rows in ("documents", documents), ("benchmark", [(1, ITEM)]):
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], table_rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(autouse=True)
def default_buffers_afterwards(spark):
    yield
    for key in SMALL_BUFFER_CONF:
        spark.conf.unset(key)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, monkeypatch, configure, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(staging, "LARGEST_BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = {n: generate_prose(n, 200) for n in range(60)}
    expected[60] = f"{generate_prose(60, 100)}\n{PASSAGE}"
    dirty_docs = {
        100: "too short",
        101: "buy now " * 100,
        102: f"{PASSAGE}\n{generate_prose(102, 100)}",
        103: expected[0],
        104: expected[1] + " w1",
        105: f"{generate_prose(105, 100)} {ITEM}",
    }
    rows = [(n, text, "en") for n, text in (expected | dirty_docs).items()]
    result_rows = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, rows)
    ).collect()
    expected[102] = generate_prose(102, 100)
    decode = SentencePieceProcessor(tokenizer_path(PIECE_MODEL)).decode
    assert {row.doc_id: decode(row.token_ids) for row in result_rows} == expected
    assert all(
        row.n_chars == len(expected[row.doc_id]) and row.round_trip
        for row in result_rows
    )


def test_pipeline_matches_chained_references_on_sample_data(spark, data_folders):
    data_dir = data_folders["sf0.01"]
    quality_ids = {
        row.doc_id for row in document_quality(spark, data_dir).filter("kept").collect()
    }
    raw_rows = [
        (row["doc_id"], row["text"]) for row in read_test_table(data_dir, "documents")
    ]
    quality_rows = [row for row in raw_rows if row[0] in quality_ids]
    line_deduped_rows = [
        (n, text) for n, text, _ in reference_line_dedup(quality_rows) if text.strip()
    ]
    canonical_ids = {
        n
        for n, _, _, kept in reference_duplicate_groups(line_deduped_rows, 5, 80)
        if kept
    }
    near_deduped_rows = [row for row in line_deduped_rows if row[0] in canonical_ids]
    items = [
        (row["item_id"], row["text"]) for row in read_test_table(data_dir, "benchmark")
    ]
    leaks = reference_leaks(near_deduped_rows, items)
    encode = SentencePieceProcessor(tokenizer_path(PIECE_MODEL)).encode
    expected = {n: encode(text) for n, text in near_deduped_rows if n not in leaks}
    assert (
        len(raw_rows)
        > len(quality_rows)
        > len(line_deduped_rows)
        > len(near_deduped_rows)
        > len(expected)
    )
    result_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        len(result_rows) == len(expected)
        and {row.doc_id: row.token_ids for row in result_rows} == expected
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path, rows):
    data_dir = write_data_folder(tmp_path, [])
    docs_df = with_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["documents"], [(*row, None, None) for row in rows])
    )
    *filter_stages, (_, tokenize_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = staging.materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes and len(
            rows
        ) // 2 <= result_df.count() <= len(rows)
    assert tokenize_stage(spark, docs_df, data_dir).filter("round_trip").count() == len(
        rows
    )


def test_tokenize_sets_buffer_conf_for_later_writes_but_run_leaves_it_unset(
    spark, tmp_path
):
    def get_buffer_conf():
        return {key: spark.conf.get(key, None) for key in SMALL_BUFFER_CONF}

    data_dir = write_data_folder(tmp_path, [])
    assert corpus_pipeline.run(spark, data_dir).isEmpty() and not any(
        get_buffer_conf().values()
    )
    corpus_pipeline.tokenize(
        spark, make_df(spark, TABLE_SCHEMAS["documents"], []), data_dir
    )
    assert get_buffer_conf() == SMALL_BUFFER_CONF
