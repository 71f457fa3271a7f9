"""Filter low-quality documents using count-based heuristics and per-language perplexity bands."""

from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exp,
    floor,
    greatest,
    lit,
    log2,
    percentile,
    posexplode,
    sqrt,
    when,
)

from deckspark.llm.corpus import ROW_KEY_COLUMNS, row_keys, anti_join_documents
from deckspark.llm.kneser_ney import (
    PairModel,
    compute_in_sample_perplexities,
    compute_perplexities,
)
from deckspark.llm.words import Lines, Words, mix64, segment_sums
from deckspark.plans.joins import attach
from deckspark.plans.staging import (
    materialize,
    materialize_lookup,
    release,
    repartition_small_input,
)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
BAND_RATIO = 3.0
SHORT_TEXT_WORDS = 256
STANDARD_DEVIATIONS = 3
# With fewer documents than this, an outlier would dominate the spread it is compared against.
LANGUAGE_PRIOR_DOCS = 10

COUNT_COLUMNS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PERPLEXITY_COLUMNS = ("perplexity", "word_perplexity")
# Maps each band to the metric it bounds and its direction from the median (1 above, -1 below).
_BANDS = {
    "upper_band": ("perplexity", 1),
    "lower_word_band": ("word_perplexity", -1),
    "upper_word_band": ("word_perplexity", 1),
}
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


def _count_repeated_words(words: Words, salts: np.ndarray) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    hashes += salts[words.text[window_starts]]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated_starts = window_starts[
        pc.is_in(pa.array(hashes), duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.offsets)


def _compute_text_counts(words: Words) -> dict[str, np.ndarray]:
    num_texts, lines = len(words.counts), Lines(words)
    salts = mix64(np.arange(num_texts, dtype=np.uint64))
    _, first_seen = np.unique(lines.hashes + salts[lines.text], return_index=True)
    word_bytes = segment_sums(words.ends - words.starts, words.offsets)
    symbol_mask = np.frombuffer(words.raw.tobytes().translate(_IS_SYMBOL), bool)
    return {
        "word_chars": word_bytes - words.bytes_where(words.raw & 0xC0 == 0x80),
        "n_symbols": words.bytes_where(symbol_mask),
        "n_dup_lines": np.bincount(
            np.delete(lines.text, first_seen), minlength=num_texts
        ),
        "n_repeat_words": _count_repeated_words(words, salts),
    }


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _language_join_key() -> Column:
    """Return a null-safe join key that puts documents without a language in their own group."""
    return coalesce(concat(lit("="), "lang"), lit("")).alias("language")


def _median_log_perplexities(passing_df: DataFrame) -> DataFrame:
    """Compute the median of each log perplexity per ``language``.

    Each language is smoothed with ``LANGUAGE_PRIOR_DOCS`` pseudo-documents at the global median.
    This stops a few outliers from setting their own baseline and barely affects larger languages.
    """
    # Rounding keeps the histogram for an exact median small in each group and task.
    log_perplexities = array(*(F.round(F.log(name), 2) for name in PERPLEXITY_COLUMNS))
    exploded_df = passing_df.select(
        "language", posexplode(log_perplexities).alias("order", "level")
    )
    histogram_df = materialize(exploded_df.groupBy(exploded_df.columns).count())
    median = percentile("level", 0.5, col("count"))
    global_medians_df = histogram_df.groupBy("order").agg(median.alias("level"))
    # The broadcast side has only two rows, one per n-gram order.
    prior_df = (
        histogram_df.select("language", "order")
        .distinct()
        .join(broadcast(global_medians_df), "order")
    )
    smoothed_df = histogram_df.unionByName(
        prior_df.withColumn("count", lit(LANGUAGE_PRIOR_DOCS))
    )
    medians_df = (
        smoothed_df.groupBy("language")
        .pivot("order", list(range(len(PERPLEXITY_COLUMNS))))
        .agg(median)
    )
    lookup_df = materialize_lookup(
        medians_df.toDF("language", *(f"usual_{n}" for n in PERPLEXITY_COLUMNS))
    )
    release(histogram_df)
    return lookup_df


def _with_perplexity_bands(scores_df: DataFrame, band_ratio: float) -> DataFrame:
    """Add the ``_BANDS`` columns around each language's medians, widened for noisy short texts."""
    length_bucket = floor(log2(greatest("n_words", lit(1)) + 0.5)).alias("length")
    df = scores_df.select(
        "*", _language_join_key(), length_bucket, lit(0).alias("corpus")
    )
    df = attach(
        df, _median_log_perplexities(df.filter(~_fails_base_rules())), ["language"]
    )

    sqrt_n = sqrt(greatest("n_words", lit(1)))
    length_aggs = []
    language_aggs = []
    global_aggs = []
    bands = {}
    for band, (metric, sign) in _BANDS.items():
        median = col(f"usual_{metric}")
        deviation = sign * (F.round(F.log(metric), 2) - median)
        deviation = when(deviation > 0, deviation)
        # Standard error scales as 1/sqrt(n), so sparse buckets can fall back on other lengths.
        pooled_mad = F.median(F.round(deviation * sqrt_n, 1))
        has_enough_docs = count(deviation) >= LANGUAGE_PRIOR_DOCS
        length_aggs.append(
            when(has_enough_docs, F.median(deviation)).alias(f"by_{band}")
        )
        language_aggs.append(when(has_enough_docs, pooled_mad).alias(f"pooled_{band}"))
        global_aggs.append(pooled_mad.alias(f"overall_{band}"))
        mad = coalesce(
            f"by_{band}", coalesce(f"pooled_{band}", f"overall_{band}") / sqrt_n
        )
        margin = STANDARD_DEVIATIONS * _MAD_TO_STDDEV * mad
        short_text_margin = when(col("n_words") < SHORT_TEXT_WORDS, margin)
        bands[band] = exp(
            median + sign * greatest(lit(log(band_ratio)), short_text_margin)
        )
    passing_df = df.filter(~_fails_base_rules())
    grouping_keys = ["language", "length"], ["language"], ["corpus"]
    for keys, aggs in zip(grouping_keys, (length_aggs, language_aggs, global_aggs)):
        df = attach(df, materialize_lookup(passing_df.groupBy(keys).agg(*aggs)), keys)
    return df.withColumns(bands)


def _compute_quality_metrics(
    documents: DataFrame, band_ratio: float, model: PairModel | None
) -> DataFrame:
    texts_df = documents.select("doc_id", "lang", *row_keys("lang"), "text")
    if (repartitioned_df := repartition_small_input(texts_df)) is not texts_df:
        # Sort deterministically so that a retried task sends the same requests.
        texts_df = repartitioned_df.sortWithinPartitions(ROW_KEY_COLUMNS)
    if model is None:
        scores_df = compute_in_sample_perplexities(
            texts_df, _compute_text_counts, COUNT_COLUMNS
        )
    else:
        scores_df = compute_perplexities(
            texts_df, model, False, _compute_text_counts, COUNT_COLUMNS
        )

    within_bands = col("word_perplexity").between(
        col("lower_word_band"), col("upper_word_band")
    )
    within_bands &= col("perplexity") <= col("upper_band")
    return _with_perplexity_bands(scores_df, band_ratio).select(
        "doc_id",
        "n_words",
        *COUNT_COLUMNS,
        _fails_base_rules().alias("base_failed"),
        (~_fails_base_rules() & within_bands).alias("kept"),
        "lang",
        *PERPLEXITY_COLUMNS,
        *_BANDS,
        *ROW_KEY_COLUMNS,
    )


def evaluate_quality(
    documents: DataFrame, band_ratio: float = BAND_RATIO, model: PairModel | None = None
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each ``doc_id, text, lang`` row.

    Words are split on ASCII whitespace. ``base_failed`` is true if a text has fewer than ten
    words, or if more than 20% of its words are in 5-grams that repeat within the text.

    The remaining texts are rejected if their perplexity under either n-gram order exceeds
    ``band_ratio`` times their language's median, or if the lower-order perplexity is below the
    median by more than the same factor. Only the lower order has a lower bound, because the higher
    order also assigns low perplexity to any text that is duplicated in the corpus. Estimates are
    noisier for texts under 256 words, so their bands extend at least three standard deviations,
    measured on that side of the median among texts of the same language and power-of-two length
    bucket. Languages with very few texts fall back to the corpus-wide medians and spread.
    The language model is trained on ``documents`` unless ``model`` is provided.

    Returns one row per input row, including duplicates, and no rows for empty input. Other columns
    are ignored. Null text has zero words, and a null ``lang`` is treated as its own language.
    Long texts are not truncated.
    """
    return _compute_quality_metrics(documents, band_ratio, model).drop(*ROW_KEY_COLUMNS)


def drop_low_quality(
    documents: DataFrame, band_ratio: float = BAND_RATIO, model: PairModel | None = None
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    return anti_join_documents(
        documents,
        _compute_quality_metrics(documents, band_ratio, model).filter(~col("kept")),
        "lang",
    )
