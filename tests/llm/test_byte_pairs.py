"""Test byte-level BPE against the ``tokenizers`` package. All text defined here is synthetic."""

import hashlib
import json
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, pre_tokenizers

from deckspark.llm import jobs
from deckspark.llm.byte_pairs import BytePairModel, WordTrie, decode, encode
from deckspark.llm.corpus import tokenizer_path
from deckspark.llm.pretokens import build_character_classes, split_words
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read_test_table,
    parametrize_scales,
)
from tests.support import collect_row_counts

TOKENIZER_PATH = tokenizer_path(jobs.BYTE_PAIR_MODEL)
FRAGMENTS = [
    *"'''   \n\t\r\x85\xa0 　\x1c\x00sStdmx07٣½!-é李🎲́",
    *("re", "ve", "ll", " the", "ing", "<|endoftext|>", "<|", "endoftext|>"),
]


@pytest.fixture(scope="module")
def model():
    return BytePairModel.load(TOKENIZER_PATH)


def generate_random_texts(count, fragments=FRAGMENTS, max_fragments=12):
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def collect_token_ids(encoded_df):
    return [row.token_ids for row in encoded_df.sort("doc_id").collect()]


def test_pre_tokenization_matches_reference_across_unicode():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x32400),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    blocks = [
        "a".join(map(chr, code_points[i : i + 999]))
        for i in range(0, len(code_points), 999)
    ]
    texts = [*generate_random_texts(20_000), *blocks]
    words, offsets = split_words(pa.array(texts), build_character_classes())
    actual = [word.decode() for word in words.dictionary_decode().to_pylist()]
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert actual[start:end] == [
            text[a:b] for _, (a, b) in pre_tokenizer.pre_tokenize_str(text)
        ]


def test_trie_has_one_node_for_each_distinct_prefix():
    words = sorted(
        {text.encode() for text in generate_random_texts(500, "abé")} - {b""}, key=hash
    )
    trie = WordTrie.of(pa.array(words))
    path = b""
    prefixes = []
    for depth, label, word_index in zip(*trie):
        path = path[:depth] + bytes([label])
        prefixes.append(path)
        assert word_index == (words.index(path) if path in words else -1)
    assert prefixes == sorted(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


@pytest.mark.parametrize("special_as_text", [False, True])
def test_token_ids_match_reference(spark, model, special_as_text):
    texts = generate_random_texts(5000) + [
        char * count for char in "a=. 0\n" for count in range(1, 80)
    ]
    reference = Tokenizer.from_file(TOKENIZER_PATH)
    reference.encode_special_tokens = special_as_text
    encoded_df = encode(
        make_documents_df(spark, enumerate(texts)),
        model,
        special_as_text=special_as_text,
    )
    assert collect_token_ids(encoded_df) == [
        encoding.ids for encoding in reference.encode_batch(texts)
    ]


def test_encode_handles_shuffled_merges_and_unreachable_tokens(spark, tmp_path):
    # Shuffle a synthetic vocabulary's merges so some rank before the merges that build their parts.
    rng = random.Random(1)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 60:
        pair = rng.choices(tokens[:15], k=2)
        if pair not in merges:
            merges.append(pair)
            tokens.append("".join(pair))
    rng.shuffle(merges)
    with open(TOKENIZER_PATH, encoding="utf-8") as file:
        config = json.load(file)
    vocab = dict.fromkeys([*pre_tokenizers.ByteLevel.alphabet(), *tokens])
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(vocab)},
        "merges": merges,
    }
    (path := tmp_path / "shuffled.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )

    texts = generate_random_texts(3000, "abc", 30)
    encoded_df = encode(
        make_documents_df(spark, enumerate(texts)), BytePairModel.load(str(path))
    )
    expected = Tokenizer.from_file(str(path)).encode_batch(texts)
    assert collect_token_ids(encoded_df) == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_edge_case_rows_and_columns(spark, model, packed):
    input_df = make_documents_df(spark, make_edge_case_rows(), clashing=True).drop(
        "token_ids"
    )
    decoded_df = decode(
        encode(input_df.withColumn("token_ids", lit(1)), model, packed), model
    )
    assert sorted(decoded_df.columns) == sorted(input_df.columns)
    expected = Counter(
        (doc_id, text or "", "kept") for doc_id, text, _ in make_edge_case_rows()
    )
    assert collect_row_counts(decoded_df, "doc_id", "text", "kept") == expected
    assert decode(encode(input_df.limit(0), model, packed), model).count() == 0


@pytest.mark.parametrize("skip_special", [False, True])
def test_decode_matches_reference_for_arbitrary_ids(spark, model, skip_special):
    rng = random.Random(0)
    candidate_ids = [*range(94, 256), 447, 50_256, 50_257, 2**31 - 1]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(2000)]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id long, token_ids array<int>")
    texts = [
        row.text for row in decode(df, model, skip_special).sort("doc_id").collect()
    ]
    assert texts == Tokenizer.from_file(TOKENIZER_PATH).decode_batch(
        id_lists, skip_special
    )


def test_handles_malformed_input(spark, model):
    # Deliberately corrupted: null and negative ids, a truncated packed id, and invalid UTF-8.
    array_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 65],)], "token_ids array<int>"
    )
    packed_df = spark.createDataFrame(
        [(None,), (b"@\0\0\0A\0",), (b"A\0\0\0",)], "token_ids binary"
    )
    assert set(collect_row_counts(decode(array_df, model))) == {("",), ("ab",)}
    assert set(collect_row_counts(decode(packed_df.coalesce(1), model))) == {
        ("",),
        ("a",),
        ("b",),
    }
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert decode(encode(invalid_utf8_df, model), model).first().text == "a�b"


def test_load_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        BytePairModel.load(tokenizer_path("word_bpe_49k.json"))


@parametrize_scales
def test_dataset_digests_match_reference(spark, data_folders, scale):
    rows = read_test_table(data_folders[scale], "documents")
    reference = Tokenizer.from_file(TOKENIZER_PATH)
    expected = Counter()
    for row, encoding in zip(
        rows, reference.encode_batch([row["text"] or "" for row in rows])
    ):
        payloads = (
            struct.pack(f"<{len(encoding)}I", *encoding.ids),
            reference.decode(encoding.ids, False).encode(),
        )
        expected[
            row["doc_id"],
            len(encoding),
            *(hashlib.sha256(p).hexdigest() for p in payloads),
        ] += 1
    assert (
        collect_row_counts(jobs.byte_pair_digests(spark, data_folders[scale]))
        == expected
    )
