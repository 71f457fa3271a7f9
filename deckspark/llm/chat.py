"""Turning conversations into prefix-target examples in the ChatML template, with SQL functions.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
Inside a text, every ``<`` that leads through any backslashes to a ``|`` gains one backslash. So no
text can spell a control string, ordinary backslashes stay, and the change can be undone exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    greatest,
    instr,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from deckspark.plans.staging import with_columns_evaluated_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TARGET_ROLE = "assistant"
EXAMPLES_PER_TASK = 32


def escape(text: Column) -> Column:
    """Make a text unable to open a control string."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _format_turn(turn: Column) -> Column:
    return concat(
        lit(TURN_START),
        url_encode(turn["role"]),
        lit("\n"),
        escape(turn["text"]),
        lit(TURN_END),
    )


def parse_turns(formatted: Column) -> Column:
    """Read a formatted text back into an array of ``role, text``."""

    def turn(body: Column) -> Column:
        role_end = instr(body, "\n")
        role = body.substr(lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1)
        text = unescape(substr(body, role_end + 1))
        return struct(url_decode(role).alias("role"), text.alias("text"))

    bodies = split(formatted, rf"\Q{TURN_END}\E")
    return transform(F.filter(bodies, lambda body: body != ""), turn)


def trainable_text() -> Column:
    """The reply under an example's loss mask, as it was said."""
    start = col("loss_start")
    end = col("loss_end")
    return unescape(col("text").substr(start + 1, end - start))


def _add_example_ends(conversations: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Replace ``turns`` by their ``written`` forms, and by the ``ends`` of the examples."""

    def ends_example(turn: Column, place: Column) -> Column:
        reply = turn["role"] == TARGET_ROLE
        last = lit(keep_unanswered) & (place == size("turns") - 1)
        trainable = when(reply, length(escape(turn["text"]))).otherwise(0)
        end = struct((place + 1).alias("n_turns"), trainable.alias("trainable"))
        return when(reply | last, end)

    both = struct(
        transform("turns", _format_turn).alias("written"),
        array_compact(transform("turns", ends_example)).alias("ends"),
    )
    # Explode evaluates them once, and still lets the optimizer drop a branch that is filtered out.
    prepared = conversations.select("conv_id", explode(array(both))).select(
        "conv_id", "col.*"
    )
    return prepared.withColumns({"n_examples": size("ends"), "first": lit(0)})


def _split_into_blocks(conversations: DataFrame) -> DataFrame:
    """Deal out the ``ends`` from each ``first`` on, with only the turns that they need."""
    last = greatest(col("n_examples") - 1, lit(0))
    firsts = explode(sequence(lit(0), last, lit(EXAMPLES_PER_TASK)))
    needed = zeroifnull(array_max("ends.n_turns"))
    return (
        conversations.withColumn("first", firsts)
        .withColumn("ends", F.slice("ends", col("first") + 1, EXAMPLES_PER_TASK))
        .withColumn("written", F.slice("written", 1, needed))
        .repartition(
            conversations.sparkSession.sparkContext.defaultParallelism,
            "conv_id",
            "first",
        )
    )


def build_prefix_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """One example per assistant row of ``conv_id, turn, role, text``, with all turns up to it.

    The columns are ``conv_id``, ``example`` (from 0) of the conversation's ``n_examples``,
    ``n_turns``, ``text``, and the loss mask from ``loss_start`` up to ``loss_end`` in code points,
    which covers only the last reply's text. With ``keep_unanswered``, a conversation that doesn't
    end in a reply gets one more example with all its turns and an empty mask, so nothing is lost.

    Null roles and texts are empty, and null ids make one conversation. Null turn numbers come
    first, ties go by role and text, and a repeated row is a repeated turn. Nothing is shortened,
    other columns are ignored, and an empty table gives no examples. If a conversation ``is_long``,
    its examples are shared among several tasks.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    ordered = sort_array(collect_list(struct("turn", role, text)))
    conversations = turns.groupBy("conv_id").agg(ordered.alias("turns"))

    def chosen(is_long: bool) -> DataFrame:
        some = conversations.filter((size("turns") > EXAMPLES_PER_TASK) == is_long)
        return _add_example_ends(some, keep_unanswered).withColumn(
            "is_long", lit(is_long)
        )

    blocks = chosen(is_long=False).unionByName(_split_into_blocks(chosen(is_long=True)))
    examples = blocks.select("*", posexplode("ends").alias("place", "end")).select(
        "conv_id",
        (col("first") + col("place")).alias("example"),
        "n_examples",
        "is_long",
        "end.*",
        array_join(F.slice("written", 1, col("end.n_turns")), "").alias("text"),
    )
    loss_end = length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        "example",
        "n_examples",
        "is_long",
        "n_turns",
        "text",
        (loss_end - col("trainable")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def _aggregate_digests(examples: DataFrame) -> DataFrame:
    def digest(texts: Column) -> Column:
        return sha2(array_join(texts, ""), 256)

    is_longest = col("example") == col("n_examples") - 1
    parsed = with_columns_evaluated_once(
        examples, turns=when(is_longest, parse_turns(col("text")))
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    read = struct(
        "example",
        size("turns").cast("long").alias("n_turns"),
        digest(lines).alias("turns_sha256"),
        trainable_text().alias("reply"),
    )
    gathered = parsed.groupBy("conv_id").agg(
        sort_array(collect_list(read)).alias("read"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    longest = element_at("read", -1)
    return gathered.select(
        "conv_id",
        longest["n_turns"].alias("n_turns"),
        longest["turns_sha256"].alias("turns_sha256"),
        length(array_join("read.reply", "")).cast("long").alias("loss_chars"),
        digest(col("read.reply")).alias("loss_sha256"),
        "formatted_chars",
        size("read").cast("long").alias("n_examples"),
    )


def compute_example_digests(examples: DataFrame) -> DataFrame:
    """Read ``prefix_examples`` back into one row per conversation, to check them against a source.

    ``n_turns`` and ``turns_sha256`` describe the turns of the longest example, each as role, LF,
    text, LF. ``loss_chars`` and ``loss_sha256`` describe all masked text in order, and
    ``formatted_chars`` is the length of all ``n_examples`` together.
    """
    # Taken by themselves, the short conversations are still grouped and need no second shuffle.
    is_long = col("is_long")
    return _aggregate_digests(examples.filter(~is_long)).unionByName(
        _aggregate_digests(examples.filter(is_long))
    )
