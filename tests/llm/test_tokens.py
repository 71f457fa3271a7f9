"""Test SentencePiece encoding and WordPiece token counts against the reference libraries."""

import dataclasses
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from deckspark.llm import jobs, pieces
from deckspark.llm.corpus import tokenizer_path
from deckspark.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    read_test_table,
    parametrize_scales,
)
from tests.support import collect_row_counts

MODEL_PATH = tokenizer_path(jobs.PIECE_MODEL)
# Protobuf fields appended to a model file to override its model type and whitespace collapsing.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
COLLAPSE_SPACES_OVERRIDE = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(MODEL_PATH)


def generate_random_texts(count):
    rng = random.Random(0)
    fragments = [
        *"aeinrst  \n\t.,=-#é李🎲\x00\xa0",
        "the",
        "ing",
        "    ",
        "<s>",
        "<0x41>",
        "====",
        "“",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


def test_token_ids_match_sentencepiece(spark, model, data_folders):
    texts = [
        row["text"] for row in read_test_table(data_folders["sf0.001"], "documents")
    ]
    texts += [
        *generate_random_texts(1500),
        *(" " * n + "a" for n in range(40)),
        "ab" * 5000,
    ]
    actual = (
        pieces.encode(make_documents_df(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    assert [row.token_ids for row in actual] == SentencePieceProcessor(
        MODEL_PATH
    ).encode(texts)


def test_unigram_scores_match_sentencepiece_viterbi(spark, model, data_folders):
    rows = read_test_table(data_folders["sf0.001"], "documents")
    words = {word for row in rows for word in row["text"].split()}
    texts = sorted(words)[:3000]
    reference_tokenizer = SentencePieceProcessor(
        model_proto=Path(MODEL_PATH).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    unigram_model = dataclasses.replace(model, merge_ranks=False)
    encoded_df = pieces.encode(
        make_documents_df(spark, enumerate(texts)), unigram_model, verify=True
    )
    for row in encoded_df.collect():
        score, reference_score = (
            sum(model.scores[token_id] for token_id in token_ids)
            for token_ids in (
                row.token_ids,
                reference_tokenizer.encode(texts[row.doc_id]),
            )
        )
        assert (
            row.round_trip
            and score >= reference_score
            and score == pytest.approx(reference_score, 1e-3)
        )


def test_user_defined_symbols_match_sentencepiece(spark, tmp_path):
    # Append each synthetic chat token to the model file as a user-defined piece.
    symbols = ["<|im_start|>", "<|im_end|>", "<|im", "|><|", "ingthe"]
    fields = (
        b"\x0a%c%s\x18\x04" % (len(symbol), symbol.encode()) for symbol in symbols
    )
    extra_pieces = b"".join(b"\x0a%c%s" % (len(field), field) for field in fields)
    (path := tmp_path / "chat.model").write_bytes(
        Path(MODEL_PATH).read_bytes() + extra_pieces
    )
    rng = random.Random(0)
    fragments = [*symbols, "user", "the", "ing", " ", "\n", "<", "|", "🎲"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)]
    chat_model = pieces.PieceModel.load(str(path))
    actual = (
        pieces.encode(make_documents_df(spark, enumerate(texts)), chat_model, True)
        .sort("doc_id")
        .collect()
    )
    assert [row.token_ids for row in actual] == SentencePieceProcessor(
        str(path)
    ).encode(texts)
    assert all(row.round_trip for row in actual)


def test_model_type_is_read_from_file(model, tmp_path):
    for name, override in ("unigram", UNIGRAM_MODEL_OVERRIDE), (
        "words",
        UNIGRAM_MODEL_OVERRIDE[:-1] + b"\x03",
    ):
        (tmp_path / name).write_bytes(Path(MODEL_PATH).read_bytes() + override)
    assert (
        model.merge_ranks
        and not pieces.PieceModel.load(str(tmp_path / "unigram")).merge_ranks
    )
    with pytest.raises(ValueError, match="neither a unigram nor a BPE"):
        pieces.PieceModel.load(str(tmp_path / "words"))


def test_unigram_tie_break_prefers_longer_last_piece(spark):
    tied_model = pieces.PieceModel(
        ["", "a", "aa"], [0.0, -1.0, -2.0], [0] * 256, "", merge_ranks=False
    )
    assert pieces.encode(
        make_documents_df(spark, [(1, "aaa")]), tied_model
    ).first().token_ids == [1, 2]


def test_edge_case_rows_round_trip(spark, model):
    rows = [*make_edge_case_rows(), (1, " ▁ a▁b ", "en")]
    encoded_df = pieces.encode(make_documents_df(spark, rows, clashing=True), model)
    assert encoded_df.columns.count("token_ids") == 1 and set(
        CONFLICTING_COLUMNS
    ) <= set(encoded_df.columns)
    assert collect_row_counts(
        pieces.decode(encoded_df, model), "doc_id", "text", "lang"
    ) == Counter(rows)


def test_decode_handles_control_and_invalid_token_ids(spark, model):
    token_ids = [1, model.byte_ids[ord("a")], None, -5, 10**6, model.byte_ids[0xFF], 2]
    decoded_df = pieces.decode(
        spark.createDataFrame([(token_ids,)], "token_ids array<int>"), model
    )
    assert decoded_df.first().text == "a" + "\N{REPLACEMENT CHARACTER}" * 4


def test_rejects_model_that_normalizes_text(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        Path(MODEL_PATH).read_bytes() + COLLAPSE_SPACES_OVERRIDE
    )
    with pytest.raises(ValueError, match="normalizes"):
        pieces.PieceModel.load(str(tmp_path / "lossy.model"))


@settings(max_examples=300)
@given(
    st.sets(st.from_regex(r"(##)?[abc]{1,5}", fullmatch=True), max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=10),
)
def test_automaton_counts_match_greedy_longest_match(vocabulary, words):
    def count_greedy(word, prefix=""):
        ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in vocabulary
        ]
        if not ends or ends[-1] == len(word):
            return len(ends[-1:])
        suffix_count = count_greedy(word[ends[-1] :], "##")
        return suffix_count and suffix_count + 1

    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count(word) for word in words] == [
        count_greedy(word) for word in words
    ]


@parametrize_scales
def test_token_counts_match_wordpiece_tokenizer(spark, data_folders, scale):
    vocabulary = read_vocabulary(MODEL_PATH)
    piece_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    reference_tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def compute_expected_counts(rows):
        encodings = (
            (doc_id, reference_tokenizer.encode(text)) for doc_id, text in rows
        )
        return {
            (doc_id, len(set(enc.word_ids)), len(enc.ids), enc.ids.count(0)): 1
            for doc_id, enc in encodings
        }

    folder = data_folders[scale]
    synthetic_rows = list(enumerate(generate_random_texts(500)))
    dataset_rows = [
        (row["doc_id"], row["text"] or "")
        for row in read_test_table(folder, "documents")
    ]
    assert collect_row_counts(
        jobs.word_piece_counts(spark, folder)
    ) == compute_expected_counts(dataset_rows)
    counts_df = count_tokens(make_documents_df(spark, synthetic_rows), vocabulary)
    assert collect_row_counts(counts_df.drop("lang")) == compute_expected_counts(
        synthetic_rows
    )


def test_counts_edge_case_rows_with_text_vocabulary(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("x\n##xxx\n##x\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows(), clashing=True), vocabulary
    )
    actual = collect_row_counts(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown")
    assert (
        actual.total() == len(make_edge_case_rows()) and actual[9007, 60, 60, 60] == 2
    )
    assert {
        (9001, 0, 0, 0),
        (9002, 0, 0, 0),
        (9003, 0, 0, 0),
        (9005, 1, 100_002, 0),
    } <= set(actual)


def test_empty_input_returns_no_rows(spark, model):
    empty_df = make_documents_df(spark, [])
    assert (
        count_tokens(empty_df, ["a"]).count()
        == pieces.encode(empty_df, model).count()
        == 0
    )
    assert pieces.decode(pieces.encode(empty_df, model), model).count() == 0


@parametrize_scales
def test_sample_documents_round_trip(spark, data_folders, scale):
    encoded_rows = jobs.encode_documents(spark, data_folders[scale]).collect()
    assert len(encoded_rows) == len(read_test_table(data_folders[scale], "documents"))
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids or ())
        for row in encoded_rows
    )


def test_unit_cache_reuses_recent_entries_and_evicts_oldest():
    cache_misses = []
    oversized_unit = "x" * (pieces.MAX_CACHED_UNIT_BYTES + 1)

    def segment(unit):
        cache_misses.append(unit)
        return tuple(unit.encode())

    cache = pieces._UnitCache(segment, capacity=3)
    for units in (
        ["a", "bb", oversized_unit],
        [],
        ["c", "bb", "d", oversized_unit],
        ["d", "a", "c"],
    ):
        actual = cache.solve(pa.array(units, pa.large_string()))
        assert actual.to_pylist() == [list(unit.encode()) for unit in units]
    assert cache_misses == ["a", "bb", oversized_unit, "c", "d", oversized_unit, "a"]
