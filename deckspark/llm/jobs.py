"""Job entry points that run each operator over the full tables of a data directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr, length, sha2, zeroifnull

from deckspark.llm import byte_pairs, pieces, warc
from deckspark.llm.chat import build_prefix_examples
from deckspark.llm.conversation_trie import build_prefix_trie
from deckspark.llm.corpus import read_corpus, tokenizer_path
from deckspark.llm.decontamination import (
    find_benchmark_passages,
    flag_contamination,
    compute_item_exposure,
)
from deckspark.llm.kneser_ney import PairModel, fit_model
from deckspark.llm.license_notices import read_templates, load_standard_templates
from deckspark.llm.licenses import scan_licenses
from deckspark.llm.line_dedup import remove_repeated_runs
from deckspark.llm.near_dedup import find_near_duplicates
from deckspark.llm.periodic_runs import MIN_REPEATS, collapse_runs
from deckspark.llm.quality import evaluate_quality
from deckspark.llm.token_counts import count_tokens, read_vocabulary
from deckspark.llm.url_filter import (
    cross_validate_url_model,
    classify_urls,
    train_url_model,
)
from deckspark.llm.url_labels import ASSUMED_BLOCKED_SHARE, load_seed_labels
from deckspark.llm.url_rules import Rule, read_rule_list, create_rule_table
from deckspark.plans.staging import release, create_scratch_folder
from deckspark.sources.inputs import has_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append pages to the Zstandard WARC archives in ``output`` and index all readable pages."""
    archive_dir = output or create_scratch_folder(spark)
    warc.write_archives(read_corpus(spark, source, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def deduplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen runs of lines from each document's text."""
    documents = read_corpus(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_runs(documents, count_as="n_removed_lines")


def word_piece_counts(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words and subword tokens in each document using a ``vocabulary`` file."""
    documents = read_corpus(spark, source, "documents").select("doc_id", "text")
    return count_tokens(
        documents, read_vocabulary(vocabulary or tokenizer_path(PIECE_MODEL))
    )


def _load_url_labels(spark: SparkSession, source: str) -> DataFrame:
    if has_table(spark, source, "url_labels"):
        return read_corpus(spark, source, "url_labels")
    return load_seed_labels(spark)


def filter_urls(
    spark: SparkSession,
    source: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    allow_lists: Sequence[str] = (),
    block_lists: Sequence[str] = (),
) -> DataFrame:
    """Classify each page URL using rules such as ``example.org/en/``, falling back to a model.

    ``allow_lists`` and ``block_lists`` are paths to files of additional rules. The model is
    trained on the ``url_labels`` table if it exists, otherwise on the bundled seed labels.
    """
    rules = [Rule.parse("allow", rule) for rule in allow] + [
        Rule.parse("block", rule) for rule in block
    ]
    rule_files = [(path, "allow") for path in allow_lists] + [
        (path, "block") for path in block_lists
    ]
    if rule_files:
        rule_dfs = (read_rule_list(spark, *rule_file) for rule_file in rule_files)
        rules = reduce(DataFrame.union, rule_dfs, create_rule_table(spark, rules))
    blocked_share = (
        None if has_table(spark, source, "url_labels") else ASSUMED_BLOCKED_SHARE
    )
    model = train_url_model(
        _load_url_labels(spark, source), blocked_share=blocked_share
    )
    return classify_urls(read_corpus(spark, source, "pages").drop("html"), model, rules)


def example_url_policy(spark: SparkSession, source: str) -> DataFrame:
    """Run ``filter_urls`` with nested rules: a blocked top-level domain and some exceptions."""
    allow = ["example.net/en/", "org/fr/"]
    block = ["net/", "example.com/de/"]
    return filter_urls(spark, source, allow, block).drop("url")


def url_model_scores(spark: SparkSession, source: str, folds: int = 5) -> DataFrame:
    """Cross-validate the ``filter_urls`` model on held-out hosts, without class reweighting."""
    return cross_validate_url_model(_load_url_labels(spark, source), folds)


def document_licenses(
    spark: SparkSession, source: str, templates: str | None = None
) -> DataFrame:
    """Detect each document's license, if any, from its full text or standard notice.

    ``templates`` is a directory of additional license texts, named like ``EUPL-1.2.txt``.
    """
    templates_df = load_standard_templates(spark)
    if templates:
        templates_df = templates_df.union(read_templates(spark, templates))
    return scan_licenses(read_corpus(spark, source, "documents"), templates_df)


def encode_documents(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece ``model`` and verify the round trip."""
    documents = read_corpus(spark, source, "documents").select("doc_id", "text")
    tokenizer = pieces.PieceModel.load(model or tokenizer_path(PIECE_MODEL))
    encoded = pieces.encode(documents, tokenizer, verify=True)
    return encoded.withColumn(
        "n_tokens", zeroifnull(array_size("token_ids")).cast("long")
    )


def byte_pair_ids(
    spark: SparkSession, source: str, model: str | None = None, packed: bool = False
) -> DataFrame:
    """Encode each document with a byte-level BPE ``model``, as an array or ``packed`` binary."""
    documents = read_corpus(spark, source, "documents").select("doc_id", "text")
    tokenizer = byte_pairs.BytePairModel.load(model or tokenizer_path(BYTE_PAIR_MODEL))
    return byte_pairs.encode(documents, tokenizer, packed)


def byte_pair_digests(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Round-trip each document through a byte-level BPE ``model`` and hash the IDs and text.

    Use the SHA-256 digests to compare results across tokenizers or copies of the corpus.
    """
    documents = read_corpus(spark, source, "documents").select("doc_id", "text")
    tokenizer = byte_pairs.BytePairModel.load(model or tokenizer_path(BYTE_PAIR_MODEL))
    encoded = byte_pairs.encode(documents, tokenizer, packed=True).withColumns(
        {
            "n_tokens": expr("length(token_ids) div 4"),
            "ids_sha256": sha2("token_ids", 256),
        }
    )
    decoded = byte_pairs.decode(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def collapse_repetitions(
    spark: SparkSession, source: str, repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse each document's consecutive repeats to one occurrence and list the runs found."""
    return collapse_runs(
        read_corpus(spark, source, "documents").select("doc_id", "text"), repeats
    )


def shared_prefixes(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct conversation prefix with the savings from caching it."""
    return build_prefix_trie(read_corpus(spark, source, "conversations")).nodes


def chat_examples(spark: SparkSession, source: str) -> DataFrame:
    """Build one training example per assistant turn, with the preceding turns as context."""
    return build_prefix_examples(read_corpus(spark, source, "conversations"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with at least 85% similarity on three-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, source, "documents"), shingle_words=3, percent=85
    )


def language_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a bigram model, save it to the ``language_model`` directory and return shard sizes."""
    model_dir = f"{output or create_scratch_folder(spark)}/language_model"
    model = fit_model(read_corpus(spark, source, "documents"))
    model.save(model_dir)
    release(*model.tables)
    stored_bytes = (length("hashes") + length("counts")).alias("stored_bytes")
    return PairModel.load(spark, model_dir).pairs.select("shard", stored_bytes)


def document_quality(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Evaluate document quality using count metrics and per-language perplexity bands.

    ``model`` is a directory written by ``language_model``. If omitted, a model is fitted on the
    documents.
    """
    pair_model = PairModel.load(spark, model) if model else None
    return evaluate_quality(read_corpus(spark, source, "documents"), model=pair_model)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report which benchmark items each document overlaps."""
    documents, benchmark = (
        read_corpus(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(documents, benchmark)


def leaked_passages(spark: SparkSession, source: str) -> DataFrame:
    """Locate benchmark passages in the documents and report the leaked fraction of each item."""
    documents, benchmark = (
        read_corpus(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(documents, benchmark)


def benchmark_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each benchmark item could be checked and how many documents quote it."""
    documents, benchmark = (
        read_corpus(spark, source, name) for name in ("documents", "benchmark")
    )
    return compute_item_exposure(documents, benchmark)
