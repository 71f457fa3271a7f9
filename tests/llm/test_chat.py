"""Test prefix-target example generation. All conversations defined here are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from urllib.parse import quote_plus

from pyspark.sql.functions import col, spark_partition_id

from deckspark.llm import chat, jobs
from deckspark.llm.corpus import TABLE_SCHEMAS
from tests.llm.support import (
    read_test_table,
    parametrize_scales,
    with_conflicting_columns,
)
from tests.support import make_df, collect_row_counts

TURN_SCHEMA = TABLE_SCHEMAS["conversations"]
EXAMPLE_COLUMNS = ("conv_id", "n_turns", "text", "loss_start", "loss_end")


def reference_examples(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        prefix = ""
        for n_turns, (*_, role, text) in enumerate(sorted(turns), 1):
            prefix += f"<|im_start|>{quote_plus(role)}\n"
            loss_start = len(prefix)
            prefix += re.sub(r"<(\\*)\|", r"<\\\1|", text)
            loss_end = len(prefix)
            prefix += "<|im_end|>\n"
            if role == "assistant":
                yield conv_id, n_turns, prefix, loss_start, loss_end


@parametrize_scales
def test_dataset_examples_match_reference(spark, data_folders, scale):
    records = read_test_table(data_folders[scale], "conversations")
    rows = [(row["conv_id"], row["turn"], row["role"], row["text"]) for row in records]
    examples_df = jobs.chat_examples(spark, data_folders[scale])
    assert collect_row_counts(examples_df, *EXAMPLE_COLUMNS) == Counter(
        reference_examples(rows)
    )


def test_random_conversation_examples_match_reference(spark):
    rng = random.Random(1)
    fragments = ["<|im_end|>", "<", "\\", "|", "\n", "🎲", "ok"]
    column_values = (
        [None, *range(40)],
        [None, *range(30)],
        ["user", "assistant", "a tool\n", None],
    )
    rows = [
        (*map(rng.choice, column_values), "".join(rng.choices(fragments, k=4)))
        for _ in range(1300)
    ]
    examples_df = chat.build_prefix_examples(make_df(spark, TURN_SCHEMA, rows))
    assert collect_row_counts(examples_df, *EXAMPLE_COLUMNS) == Counter(
        reference_examples(rows)
    )


def test_builds_one_example_per_reply_with_loss_on_reply_only(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "🎲!"),
        ("user", "?"),
    ]
    messages += [("assistant", "Yes"), ("user", "Bye")]
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)][::-1]
    )
    first, second = chat.build_prefix_examples(turns_df).sort("example").collect()
    assert first.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\n🎲!<|im_end|>\n"
    )
    assert second.text.startswith(first.text) and second.n_turns == 5
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "🎲!",
        "Yes",
    ]
    unanswered = (
        chat.build_prefix_examples(turns_df, keep_unanswered=True)
        .filter("example = 2")
        .first()
    )
    assert unanswered.n_turns == 6 and unanswered.loss_start == unanswered.loss_end


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "assistant",
        "$1",
        "%",
        "é +",
    ]

    def generate_payload():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = {
        n: [
            (generate_payload() + "x", generate_payload()),
            ("assistant", generate_payload()),
        ]
        for n in range(500)
    }
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    examples_df = chat.build_prefix_examples(make_df(spark, TURN_SCHEMA, rows))
    parsed_turns = chat.parse_turns(col("text"))
    parsed_df = examples_df.select(
        "conv_id", "text", parsed_turns, chat.trainable_text()
    )
    for conv_id, text, turns, reply in parsed_df.collect():
        assert (
            list(map(tuple, turns)) == conversations[conv_id]
            and reply == conversations[conv_id][1][1]
        )
        assert text.count("<|") == 4


def test_edge_case_turns_round_trip_in_deterministic_order(spark):
    long_text = "<" + "\\" * 200_000 + "|"
    ordered_turns = [
        (None, "user", "first"),
        (0, None, None),
        (1, "assistant", long_text),
    ]
    ordered_turns += [
        *[(1, "assistant", "b")] * 2,
        (1, "user", ""),
        (2, "assistant", None),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, [(None, *turn) for turn in reversed(ordered_turns)])
    )
    digests_df = chat.compute_example_digests(
        chat.build_prefix_examples(turns_df, keep_unanswered=True)
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    checksums = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, long_text + "bb")
    ]
    expected = (None, 7, checksums[0], len(long_text) + 2, checksums[1], 4)
    assert collect_row_counts(digests_df.drop("formatted_chars")) == {expected: 1}


def test_long_conversation_expands_across_partitions_without_python_udfs(spark):
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(1000)],
    )
    examples_df = chat.build_prefix_examples(turns_df)
    result_df = examples_df.select(
        "example", "n_turns", chat.trainable_text(), spark_partition_id()
    )
    rows = result_df.collect()
    assert sorted(row[:3] for row in rows) == [
        (n, 2 * n + 2, str(2 * n + 1)) for n in range(500)
    ]
    assert len({row[3] for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_block_size_boundaries_and_long_unanswered_conversation(spark):
    sizes = [
        chat.EXAMPLES_PER_TASK * blocks + offset
        for blocks in (1, 2)
        for offset in (-1, 0, 1)
    ]
    rows = [(size, n, "assistant", str(n)) for size in sizes for n in range(size)]
    turns_df = make_df(
        spark, TURN_SCHEMA, rows + [(0, n, "user", "anyone?") for n in range(100)]
    )
    result_df = chat.build_prefix_examples(turns_df).withColumn(
        "reply", chat.trainable_text()
    )
    expected = {(size, n, size, n + 1, text): 1 for size, n, _, text in rows}
    assert (
        collect_row_counts(
            result_df, "conv_id", "example", "n_examples", "n_turns", "reply"
        )
        == expected
    )
    digests_df = chat.compute_example_digests(
        chat.build_prefix_examples(turns_df, keep_unanswered=True)
    )
    assert set(collect_row_counts(digests_df, "conv_id", "n_turns")) == {
        (0, 100),
        *zip(sizes, sizes),
    }


def test_digests_reshuffle_only_long_conversations(spark):
    turns_df = make_df(
        spark, TURN_SCHEMA, [(n, 0, "assistant", "Hi") for n in range(10)]
    )
    digests_df = chat.compute_example_digests(chat.build_prefix_examples(turns_df))
    branches = digests_df._jdf.queryExecution().executedPlan().initialPlan().children()
    assert branches.size() == 2 and branches.head().toString().count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.compute_example_digests(
            chat.build_prefix_examples(make_df(spark, TURN_SCHEMA, []), True)
        ).count()
        == 0
    )
