"""Corpus pipeline: quality filtering, line and document deduplication, decontamination, encoding.

Each stage consumes the full output of the previous one, materialized as Parquet. All stages process
texts of any length without truncation, return no rows for empty input, and pass extra columns
through unchanged regardless of name, except for the stage's documented output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from deckspark.llm.corpus import read_corpus, tokenizer_path
from deckspark.llm.decontamination import drop_contaminated
from deckspark.llm.jobs import PIECE_MODEL
from deckspark.llm.line_dedup import remove_repeated_runs
from deckspark.llm.near_dedup import drop_near_duplicates
from deckspark.llm.pieces import PieceModel, encode
from deckspark.llm.quality import drop_low_quality
from deckspark.plans.staging import materialize, release
from deckspark.session import SMALL_BUFFER_CONF, set_defaults, unless_set


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their perplexity range.

    Null and empty texts count as too short. Rows are evaluated independently of their id, so
    duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents left with no words as a result.

    The occurrence with the smallest id is kept; null ids sort last. Rows with the same id and text
    count as one occurrence and are all kept, as are texts that had no words to begin with.
    ``n_chars`` is recomputed.
    """
    deduplicated_df = remove_repeated_runs(docs, drop_emptied=True)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity).

    Texts with no words and rows with a null id are never near-duplicates. Rows with the same id
    and text are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item in the data directory.

    Each row is evaluated on its own text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``token_ids`` and add a ``round_trip`` check.

    All rows are kept. Null text yields null ids, and empty text yields an empty array. Encoding
    runs lazily in Python when the caller writes the result, so the batch size limit is left set on
    the session.
    """
    set_defaults(spark, SMALL_BUFFER_CONF)
    return encode(docs, PieceModel.load(tokenizer_path(PIECE_MODEL)), verify=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    previous_outputs = []
    with unless_set(spark, SMALL_BUFFER_CONF):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            release(*previous_outputs)
            previous_outputs = [docs]
    return docs
