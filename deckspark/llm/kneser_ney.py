"""Fit and apply an interpolated modified Kneser-Ney bigram (word pair) model on Spark.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998): three discounts per order, with continuation counts for the lower order.

Words are identified by 64-bit hashes, with no limit on vocabulary size. The most common words get
compact IDs and their statistics are broadcast. Pairs of common words are stored in a sharded table,
where each shard is a sorted array of hashed ID pairs with their counts. A text is scored by sending
lookup requests to the shards and summing the responses. Frequent pairs are scored map-side to avoid
hot keys. Each remaining (rare) word is stored as a row with its pairs and looked up with a join.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    count_if,
    exp,
    inline,
    least,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StructType

from deckspark.llm.packing import pack, pack_deltas, unpack, unpack_deltas
from deckspark.llm.words import (
    SLICE_ROWS,
    Words,
    counts_to_offsets,
    release_unused_memory,
    run_starts,
    slice_batches,
    segment_sums,
)
from deckspark.plans.joins import attach
from deckspark.plans.staging import materialize, release
from deckspark.session import low_resource_usage, unless_set

ID_BITS = 20
MAX_COMMON_WORDS = 2**ID_BITS
START_ID = 0
WORDS_PER_SHARD = 2_500_000
WORDS_PER_CHUNK = 1_000_000
MAX_FREQUENT_PAIRS = 2**20
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_RARE_ID = -1
_PAIR_BITS = 2 * ID_BITS
_HASH_MULTIPLIER = 0x9E3779B97F
_HASH_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**_PAIR_BITS)
# A chunk has fewer than 2 * SLICE_ROWS texts. Costs are integers in 1/1024 nats, so sums are exact.
_TEXT_BITS = SLICE_ROWS.bit_length()
_TEXT_MASK = 2**_TEXT_BITS - 1
_COST_BITS = 20
_UNITS_PER_NAT = 1024
_NUM_SLABS = 64
_POSTINGS_PER_BLOCK = 2**16
# A retried task may produce different chunk boundaries, so Spark must also rerun downstream tasks.
_FULL_RETRY_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true"
}
# Per-word stats: continuation count, occurrences as a context, followers seen 1, 2, 3, 4, 5+ times.
_CONTINUATIONS = 0
_TOTAL = 1
_FOLLOWERS = 2
_TALLIES = 7
_WORD_STATS_COLUMNS = (
    "continuations",
    "total",
    *(f"followers_{count}" for count in range(1, 6)),
)
_MODEL_TABLES = ("pairs", "rare_words")
_MODEL_ARRAYS = (
    "words",
    "common_hashes",
    "rare_sums",
    "frequent_hashes",
    "frequent_counts",
)
_ROW_HASH_COLUMN = "_row_hash"
_RARE_PAIRS_SCHEMA = f"{_ROW_HASH_COLUMN} long, first boolean, word long, other long, leads boolean, both_rare boolean"


@dataclass(frozen=True)
class PairModel:
    """Bigram counts and per-word statistics for a corpus.

    ``pairs`` has one row per ``shard`` with the packed ``hashes`` and ``counts`` of common-word
    pairs. If ``single_pairs`` is false, singleton pairs only contribute to the per-word statistics.
    Such a model can only score its training corpus, where any missing pair must be a singleton.

    ``words`` holds the statistics for the sorted ``common_hashes``, which include ``START_ID``.
    ``rare_words`` holds the statistics for every other word and the counts of the pairs keyed by
    it. ``rare_sums`` holds the totals of those statistics, followed by the number of rare words
    with 1, 2, 3, 4 and 5+ continuations.
    """

    pairs: DataFrame
    rare_words: DataFrame
    shards: int
    single_pairs: bool
    words: np.ndarray
    common_hashes: np.ndarray
    rare_sums: np.ndarray
    frequent_hashes: np.ndarray
    frequent_counts: np.ndarray

    @property
    def tables(self) -> list[DataFrame]:
        """The model's DataFrames, which grow with the corpus."""
        return [getattr(self, name) for name in _MODEL_TABLES]

    def save(self, path: str) -> None:
        """Save the model to a new directory so that later runs can score other corpora."""
        for name, df in zip(_MODEL_TABLES, self.tables):
            df.write.parquet(f"{path}/{name}")
        summary = {
            name: [zlib.compress(getattr(self, name).astype("<i8").tobytes(), 1)]
            for name in _MODEL_ARRAYS
        }
        # Write the summary last so that its absence indicates an incomplete save.
        table = pa.table(
            {"shards": [self.shards], "single_pairs": [self.single_pairs], **summary}
        )
        self.pairs.sparkSession.createDataFrame(table).write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PairModel":
        """Load a model written by ``save``. Its tables are read lazily from ``path``."""
        summary = spark.read.parquet(f"{path}/summary").first()
        if "single_pairs" not in summary:
            raise ValueError(
                f"the model in {path} lacks the pairs seen once; count it again"
            )
        word_stats, *arrays = (
            np.frombuffer(zlib.decompress(summary[name]), "<i8")
            for name in _MODEL_ARRAYS
        )
        tables = (spark.read.parquet(f"{path}/{name}") for name in _MODEL_TABLES)
        settings = summary["shards"], summary["single_pairs"]
        return cls(*tables, *settings, word_stats.reshape(_TALLIES, -1), *arrays)


def estimate_discounts(counts_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of items seen 1 to 4 times.

    Returns ``FALLBACK_DISCOUNTS`` if the corpus is too small for a valid estimate.
    """
    freqs = np.array(list(counts_of_counts), float)
    if freqs.all():
        count = np.arange(1, 4)
        discounts = (
            count
            - (count + 1)
            * freqs[0]
            / (freqs[0] + 2 * freqs[1])
            * freqs[1:]
            / freqs[:-1]
        )
        if (discounts > 0).all():
            return np.concatenate([[0.0], discounts])
    return np.array(FALLBACK_DISCOUNTS)


def _search_sorted(sorted_values: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    return np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)


class _Common(NamedTuple):
    """Prefix index over the sorted common-word ``hashes``, with a binary search fallback.

    Broadcast it as a plain tuple: pickles reference their classes, which may not be importable on
    executors.
    """

    hashes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "_Common":
        """Build the index, using a prefix one bit longer than the number of hashes requires."""
        bits = len(hashes).bit_length() + 1
        return cls(
            hashes,
            _search_sorted(hashes, np.arange(2**bits) << (64 - bits)).astype(np.int32),
        )

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's index among the common words, or ``_RARE_ID`` if it is absent."""
        hashes = hashes.view(np.int64)
        ids = self.firsts.take(hashes >> (65 - len(self.firsts).bit_length())).astype(
            np.int64
        )
        ids += self.hashes.take(ids) < hashes
        candidates = self.hashes.take(ids, mode="clip")
        unresolved = np.flatnonzero(candidates < hashes)
        ids[unresolved] = _search_sorted(self.hashes, hashes[unresolved])
        candidates[unresolved] = self.hashes[ids[unresolved]]
        ids[candidates != hashes] = _RARE_ID
        return ids


class _WordPairs:
    """The bigrams in a batch of texts. A pair is ``rare`` if either of its words is rare."""

    def __init__(self, words: Words, common: tuple):
        self.words, common = words, _Common(*common)
        self.ids = common.ids(words.hashes)
        self.ids_before = self._before(
            self.ids, _search_sorted(common.hashes, START_ID)
        )
        self.rare = (self.ids == _RARE_ID) | (self.ids_before == _RARE_ID)

    def _before(self, values: np.ndarray, start_value: int) -> np.ndarray:
        previous = np.roll(values, 1)
        previous[self.words.offsets[:-1][self.words.counts > 0]] = start_value
        return previous

    def common_hashes(self) -> np.ndarray:
        """Return an invertible hash of the two word IDs of each common-word pair."""
        return (self.ids_before << ID_BITS | self.ids)[
            ~self.rare
        ] * _HASH_MULTIPLIER & (2**_PAIR_BITS - 1)

    def rare_rows(self, row_hashes: pa.Array) -> pa.RecordBatch:
        """Return one row per rare pair, keyed by its last rare ``word``.

        ``leads`` is true if ``word`` precedes ``other``.
        """
        hashes = self.words.hashes.view(np.int64)
        text_indices = self.words.text[self.rare]
        previous = self._before(hashes, START_ID)[self.rare]
        current = hashes[self.rare]
        key_is_first = self.ids[self.rare] != _RARE_ID
        return pa.record_batch(
            {
                _ROW_HASH_COLUMN: row_hashes.take(text_indices),
                "first": np.diff(text_indices, prepend=-1) > 0,
                "word": np.where(key_is_first, previous, current),
                "other": np.where(key_is_first, current, previous),
                "leads": key_is_first,
                "both_rare": (self.ids == self.ids_before)[self.rare],
            }
        )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def _decode_pair_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = hashes * _HASH_INVERSE & (2**_PAIR_BITS - 1)
    return pairs >> ID_BITS, pairs & (2**ID_BITS - 1)


def _split_by_shard(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted hashes and return the non-empty shard IDs and their offsets."""
    shard_ids = hashes // -(-(2**_PAIR_BITS) // num_shards)
    starts = run_starts(shard_ids)
    return shard_ids[starts], np.append(starts, len(hashes))


def _lookup_counts(
    hashes: np.ndarray, stored_hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    if not len(stored_hashes):
        return np.zeros(len(hashes), np.int64)
    indices = _search_sorted(stored_hashes, hashes)
    return np.where(stored_hashes[indices] == hashes, counts[indices], 0)


def _iter_chunks(parts: Iterable[tuple[pa.RecordBatch, np.ndarray]]) -> Iterator[tuple]:
    """Buffer (texts, hashes) into chunks large enough to sort and shuffle efficiently."""
    batch_buffer, hash_buffer = [], []

    def flush() -> tuple:
        chunk = pa.concat_batches(batch_buffer), np.concatenate(hash_buffer)
        batch_buffer.clear()
        hash_buffer.clear()
        return chunk

    for batch, hashes in parts:
        batch_buffer.append(batch)
        hash_buffer.append(hashes)
        if (
            sum(map(len, hash_buffer)) >= WORDS_PER_CHUNK
            or sum(map(len, batch_buffer)) >= SLICE_ROWS
        ):
            yield flush()
    if batch_buffer:
        yield flush()


def _find_common_words(texts: DataFrame, max_words: int) -> tuple[np.ndarray, int]:
    """Return the sorted hashes of the most common words, and the total word count.

    There are at most ``max_words`` hashes, including ``START_ID``.
    """

    def hash_words(batch):
        words = Words(batch["text"])
        return pa.record_batch({"words": words.counts}), words.hashes.view(np.int64)

    def count_words(batches):
        for _, chunk in _iter_chunks(map(hash_words, slice_batches(batches))):
            yield pa.record_batch(
                [*np.unique(chunk, return_counts=True)], ["word", "n"]
            )

    partial_counts = texts.mapInArrow(count_words, "word long, n long")
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    excluded_counts = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() >= max_words
    ]
    common_words = (
        counts.filter(col("n") > int(excluded_counts.max(initial=0)))
        .select("word")
        .toArrow()
    )
    release(counts)
    total_words = int(histogram["n"].to_numpy() @ histogram["count"].to_numpy())
    return np.union1d(common_words["word"].to_numpy(), [START_ID]), total_words


def _count_pairs(
    texts: DataFrame, num_shards: int, common, min_count: int
) -> DataFrame:
    """Count common-word pairs by shard, and emit serialized rare pairs under negative shard IDs.

    Rare pairs are passed through unaggregated so that one scan of the texts produces both kinds.
    """

    def count_partition(batches):
        rare_payloads = []

        def extract_pairs(batch):
            pairs = _WordPairs(Words(batch["text"]), common.value)
            if pairs.rare.any():
                rare_payloads.append(
                    _serialize_batch(pairs.rare_rows(batch[_ROW_HASH_COLUMN]))
                )
            return pa.record_batch({"words": pairs.words.counts}), pairs.common_hashes()

        for _, chunk in _iter_chunks(map(extract_pairs, slice_batches(batches))):
            hashes, counts = np.unique(chunk, return_counts=True)
            shard_ids, offsets = _split_by_shard(hashes, num_shards)
            offsets = np.pad(offsets, (0, len(rare_payloads)), "edge")
            rare_shard_ids = np.full(
                len(rare_payloads), -1 - TaskContext.get().partitionId()
            )
            yield pa.record_batch(
                {
                    "shard": np.append(shard_ids, rare_shard_ids),
                    "hashes": pack_deltas(hashes, offsets),
                    "counts": pack(counts, offsets),
                    "rare": pa.array(
                        [None] * len(shard_ids) + rare_payloads, pa.binary()
                    ),
                }
            )
            rare_payloads.clear()

    def merge_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = unpack_deltas(batch["hashes"])[0]
        counts = unpack(batch["counts"])[0]
        order = np.argsort(hashes, kind="stable")
        starts = run_starts(hashes[order])
        hashes = hashes[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
        is_stored = counts >= min_count
        stored_offsets = np.array([0, is_stored.sum()])
        singleton_offsets = np.array([0, (~is_stored).sum()])
        return pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "hashes": pack_deltas(hashes[is_stored], stored_offsets),
                "counts": pack(counts[is_stored], stored_offsets),
                "rare": pa.nulls(1, pa.binary()),
                "once": pack_deltas(hashes[~is_stored], singleton_offsets),
            }
        )

    def merge_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() >= 0:
            yield merge_counts(pa.concat_batches(list(batches)))
        else:
            for batch in batches:
                yield batch.append_column("once", pa.nulls(len(batch), pa.binary()))

    schema = "shard long, hashes binary, counts binary, rare binary"
    partial_counts = texts.mapInArrow(count_partition, schema)
    return partial_counts.groupBy("shard").applyInArrow(
        merge_shard, f"{schema}, once binary"
    )


def _unpack_rare_pairs(packed_rare_pairs: DataFrame) -> DataFrame:
    """Deserialize the rare pairs from ``_count_pairs`` into ``_RARE_PAIRS_SCHEMA`` rows."""

    def deserialize(batches):
        return (
            _deserialize_batch(payload)
            for batch in batches
            for payload in batch["rare"]
        )

    return packed_rare_pairs.mapInArrow(deserialize, _RARE_PAIRS_SCHEMA)


def _extract_rare_pairs(texts: DataFrame, params_bc) -> DataFrame:
    """Extract the rare pairs from arbitrary texts as ``_RARE_PAIRS_SCHEMA`` rows."""

    def extract_pairs(batches):
        for batch in slice_batches(batches):
            yield _WordPairs(Words(batch["text"]), params_bc.value["common"]).rare_rows(
                batch[_ROW_HASH_COLUMN]
            )

    return texts.select(_ROW_HASH_COLUMN, "text").mapInArrow(
        extract_pairs, _RARE_PAIRS_SCHEMA
    )


def _count_rare_pairs(rare_pairs: DataFrame) -> DataFrame:
    pairs = rare_pairs.drop(_ROW_HASH_COLUMN, "first")
    # Nearly all pairs are distinct, so map-side aggregation would not reduce the shuffle.
    return pairs.repartition("word").groupBy(pairs.columns).agg(F.count("*").alias("n"))


def _group_pairs_by_rare_word(pairs: DataFrame, min_count: int) -> DataFrame:
    """Collect each rare ``word``'s pair counts into two maps, by its position in the pair."""
    entry = struct("other", "n")
    count_maps = (
        map_from_entries(collect_list(when(col("leads") == key_is_first, entry))).alias(
            name
        )
        for name, key_is_first in (("as_first", True), ("as_last", False))
    )
    return pairs.filter(col("n") >= min_count).groupBy("word").agg(*count_maps)


def _aggregate_rare_pair_stats(pairs: DataFrame) -> DataFrame:
    """Aggregate the rare pairs' contribution to the statistics of each word, rare or common."""

    def word_struct(column_name: str, is_rare: Column, is_first: Column) -> Column:
        count = when(is_first, col("n")).otherwise(0)
        return struct(
            col(column_name).alias("word"), is_rare.alias("rare"), count.alias("n")
        )

    key_is_first = col("leads")
    pair_words = array(
        word_struct("word", lit(True), key_is_first),
        word_struct("other", col("both_rare"), ~key_is_first),
    )
    followers = (count_if(least("n", lit(5)) == count) for count in range(1, 6))
    agg_exprs = (count_if(col("n") == 0), F.sum("n"), *followers)
    grouped = pairs.select(inline(pair_words)).groupBy("word", "rare")
    return grouped.agg(
        *(expr.alias(name) for expr, name in zip(agg_exprs, _WORD_STATS_COLUMNS))
    )


def _sum_word_stats(words: DataFrame) -> np.ndarray:
    counts_of_counts = (
        count_if(least("continuations", lit(5)) == count) for count in range(1, 6)
    )
    sums = words.agg(*map(F.sum, _WORD_STATS_COLUMNS), *counts_of_counts).first()
    return np.array([value or 0 for value in sums], np.int64)


def _word_stats_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(
        [rows[name].fill_null(0).to_numpy() for name in _WORD_STATS_COLUMNS]
    )


def _aggregate_common_word_stats(pairs: DataFrame, num_common_words: int) -> np.ndarray:
    """Aggregate word statistics from common-word pairs, in slabs of consecutive word IDs."""
    slab_offsets = (
        np.arange(_NUM_SLABS + 1) * _TALLIES * -(-num_common_words // _NUM_SLABS)
    )

    def pack_slab(slab: int, stats: np.ndarray) -> pa.RecordBatch:
        indices = np.flatnonzero(stats)
        offsets = np.array([0, len(indices)])
        columns = {
            "places": pack_deltas(indices, offsets),
            "tallies": pack(stats[indices], offsets),
        }
        return pa.record_batch({"slab": [slab], **columns})

    def aggregate_partition(batches):
        stats = np.zeros(slab_offsets[-1], np.int64)
        for batch in slice_batches(batches, "once"):
            singleton_hashes = unpack_deltas(batch["once"])[0]
            stored_hashes = unpack_deltas(batch["hashes"])[0]
            for hashes, counts in (singleton_hashes, 1), (
                stored_hashes,
                unpack(batch["counts"])[0],
            ):
                context_ids, word_ids = _decode_pair_hashes(hashes)
                np.add.at(stats, word_ids * _TALLIES + _CONTINUATIONS, 1)
                np.add.at(stats, context_ids * _TALLIES + _TOTAL, counts)
                np.add.at(
                    stats,
                    context_ids * _TALLIES + _FOLLOWERS + np.minimum(counts, 5) - 1,
                    1,
                )
        for slab in range(_NUM_SLABS):
            yield pack_slab(slab, stats[slab_offsets[slab] : slab_offsets[slab + 1]])

    def merge_slab(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(slab_offsets[1], np.int64)
        for batch in slice_batches(batches, "places"):
            np.add.at(
                stats, unpack_deltas(batch["places"])[0], unpack(batch["tallies"])[0]
            )
        yield pack_slab(key[0].as_py(), stats)

    schema = "slab long, places binary, tallies binary"
    num_partitions = pairs.sparkSession.sparkContext.defaultParallelism
    partial_stats = pairs.coalesce(num_partitions).mapInArrow(
        aggregate_partition, schema
    )
    word_stats = np.zeros(slab_offsets[-1], np.int64)
    for slabs in (
        partial_stats.groupBy("slab")
        .applyInArrow(merge_slab, schema)
        .toArrow()
        .to_batches()
    ):
        indices, offsets = unpack_deltas(slabs["places"])
        indices += np.repeat(slab_offsets[slabs["slab"].to_numpy()], np.diff(offsets))
        word_stats[indices] = unpack(slabs["tallies"])[0]
    return word_stats.reshape(-1, _TALLIES)[:num_common_words].T


def _collect_frequent_pairs(
    pairs: DataFrame, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    def filter_frequent(batches):
        for batch in slice_batches(batches, "hashes"):
            hashes = unpack_deltas(batch["hashes"])[0]
            counts = unpack(batch["counts"])[0]
            yield pa.record_batch(
                {"hash": hashes[counts > threshold], "n": counts[counts > threshold]}
            )

    frequent_pairs = (
        pairs.mapInArrow(filter_frequent, "hash long, n long").toArrow().sort_by("hash")
    )
    return frequent_pairs["hash"].to_numpy(), frequent_pairs["n"].to_numpy()


def _with_row_hash(documents: DataFrame) -> DataFrame:
    """Add a hash of all atomic columns, including IDs, so duplicate texts do not cause skew."""
    atomic_columns = (
        documents[f.name]
        for f in documents.schema
        if isinstance(f.dataType, AtomicType)
    )
    return documents.withColumn(_ROW_HASH_COLUMN, xxhash64(*atomic_columns))


def _fit_model_with_rare_pairs(
    documents: DataFrame, frequent_pairs: int, common_words: int, single_pairs: bool
) -> tuple[PairModel, DataFrame]:
    """Fit a model as in ``fit_model`` and also return the texts' serialized rare pairs."""
    if not 1 <= common_words <= 2**ID_BITS:
        raise ValueError(f"common_words must be from 1 to {2**ID_BITS}")
    spark = documents.sparkSession
    texts = documents.select(_ROW_HASH_COLUMN, "text")
    min_count = 1 if single_pairs else 2
    with low_resource_usage(spark):
        common_hashes, total_words = _find_common_words(
            texts.select("text"), common_words
        )
        num_shards = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            total_words // WORDS_PER_SHARD,
        )
        common_bc = spark.sparkContext.broadcast(tuple(_Common.of(common_hashes)))
        pair_counts = materialize(_count_pairs(texts, num_shards, common_bc, min_count))
        common_bc.destroy()
        is_shard = col("shard") >= 0
        word_stats = _aggregate_common_word_stats(
            pair_counts.filter(is_shard), len(common_hashes)
        )
        pairs = materialize(pair_counts.filter(is_shard).drop("once", "rare"))
        packed_rare_pairs = materialize(pair_counts.filter(~is_shard).select("rare"))
        release(pair_counts)
        release_unused_memory()

        pair_counts = materialize(
            _count_rare_pairs(_unpack_rare_pairs(packed_rare_pairs))
        )
        rare_pair_stats = materialize(_aggregate_rare_pair_stats(pair_counts))
        for batch in rare_pair_stats.filter(~col("rare")).toArrow().to_batches():
            word_stats[
                :, np.searchsorted(common_hashes, batch["word"].to_numpy())
            ] += _word_stats_to_numpy(batch)
        rare_word_stats = rare_pair_stats.filter("rare").drop("rare")
        rare_words = materialize(
            rare_word_stats.join(
                _group_pairs_by_rare_word(pair_counts, min_count), "word", "left"
            )
        )
        release(pair_counts, rare_pair_stats)
        rare_sums = _sum_word_stats(rare_words)
        frequent = _collect_frequent_pairs(
            pairs, (word_stats[_TOTAL].sum() + rare_sums[_TOTAL]) / frequent_pairs
        )
    release_unused_memory()
    model = PairModel(
        pairs,
        rare_words,
        num_shards,
        single_pairs,
        word_stats,
        common_hashes,
        rare_sums,
        *frequent,
    )
    return model, packed_rare_pairs


def fit_model(
    documents: DataFrame,
    frequent_pairs: int = MAX_FREQUENT_PAIRS,
    common_words: int = MAX_COMMON_WORDS,
    single_pairs: bool = True,
) -> PairModel:
    """Fit a bigram model on the ``text`` column, ignoring null and blank texts.

    A pair is frequent if it accounts for more than ``1 / frequent_pairs`` of the corpus, so fewer
    than ``frequent_pairs`` qualify. This setting only controls where a pair is scored.
    ``common_words`` limits how many words have their statistics broadcast. Neither affects scores.
    Set ``single_pairs=False`` for a much smaller model that can only score its training texts.
    """
    texts = _with_row_hash(documents.select("text"))
    model, packed_rare_pairs = _fit_model_with_rare_pairs(
        texts, frequent_pairs, common_words, single_pairs
    )
    release(packed_rare_pairs)
    return model


def _estimate_parameters(model: PairModel, counted: bool) -> dict:
    """Estimate smoothing parameters from all words, plus per-word parameters for common words."""
    counts_of_counts = np.bincount(
        np.minimum(model.words[_CONTINUATIONS], 5), minlength=6
    )[1:]
    sums, counts_of_counts = np.split(
        np.append(model.words.sum(1), counts_of_counts) + model.rare_sums, [_TALLIES]
    )
    word_discounts = estimate_discounts(counts_of_counts[:4])
    distinct_pairs = max(sums[_CONTINUATIONS], 1)
    discount_mass = word_discounts[[1, 2, 3, 3, 3]] @ counts_of_counts or 1.0
    smoothing = {
        "counted": counted,
        "discounts": estimate_discounts(sums[_FOLLOWERS:][:4]),
        "word_discounts": word_discounts,
        "distinct_pairs": distinct_pairs,
        # Spread the discounted mass uniformly over the vocabulary plus one unknown word.
        "unseen": discount_mass / distinct_pairs / (counts_of_counts.sum() + 1),
    }
    slabs = [
        _compute_word_parameters(slab, smoothing)
        for slab in np.array_split(model.words, _NUM_SLABS, axis=1)
    ]
    return smoothing | {
        name: np.concatenate([slab[name] for slab in slabs]) for name in slabs[0]
    }


def _compute_word_parameters(
    word_stats: np.ndarray, smoothing: dict
) -> dict[str, np.ndarray]:
    """Compute each word's parameters for both positions in a pair.

    ``word`` holds its standard and leave-one-out unigram probabilities. ``before`` holds its total
    count and discounted mass as a context.
    """
    word_discounts = smoothing["word_discounts"]
    pair_discounts = smoothing["discounts"]
    # The second column is for leave-one-out scoring, where removing a pair removes a continuation.
    continuations = np.maximum(word_stats[_CONTINUATIONS][:, None] - np.arange(2), 0)
    discounted_probs = (
        continuations - word_discounts[np.minimum(continuations, 3)]
    ) / smoothing["distinct_pairs"]
    follower_discounts = pair_discounts[[1, 2, 3, 3, 3]]
    return {
        "word": (discounted_probs + smoothing["unseen"]).astype("f4"),
        "before": np.stack(
            [word_stats[_TOTAL], follower_discounts @ word_stats[_FOLLOWERS:]], axis=1
        ).astype("f4"),
    }


def _quantize_costs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log(np.minimum(probabilities, 1)) * -_UNITS_PER_NAT).astype(
        np.int64
    )


def _compute_common_pair_costs(
    hashes: np.ndarray, counts: np.ndarray, params: dict
) -> np.ndarray:
    """Apply ``_compute_pair_costs`` to hashed pairs of common words."""
    ids_by_role = zip(("before", "word"), _decode_pair_hashes(hashes))
    return _compute_pair_costs(
        {role: params[role].take(ids, axis=0) for role, ids in ids_by_role},
        counts,
        params,
    )


def _compute_pair_costs(
    pair_params: dict, counts: np.ndarray, params: dict
) -> np.ndarray:
    """Return the negative log probability of each pair's second word, given the stored count."""
    total, discount_mass = pair_params["before"].astype(float).T
    discounts, is_singleton = params["discounts"], 0
    if params["counted"]:
        counts = np.maximum(counts - 1, 0)
        discount_mass = (
            discount_mass
            - discounts[np.minimum(counts + 1, 3)]
            + discounts[np.minimum(counts, 3)]
        )
        total, is_singleton = total - 1, counts == 0
    unigram_probs = np.where(
        is_singleton, pair_params["word"][:, 1], pair_params["word"][:, 0]
    )
    interpolated_probs = (
        counts - discounts[np.minimum(counts, 3)] + discount_mass * unigram_probs
    ) / np.maximum(total, 1)
    return _quantize_costs(np.where(total > 0, interpolated_probs, unigram_probs))


def _score_by_rare_word(
    rare_pairs: DataFrame, rare_words: DataFrame, params_bc
) -> DataFrame:
    """Join rare pairs to their key word's statistics and sum the costs per distinct input row.

    A pair of two rare words needs a second lookup, so it stays in a separate row with zero
    ``cost`` and its first word in ``word``.
    """

    def extract_occurrences(batches):
        for batch in slice_batches(batches):
            pairs = _WordPairs(Words(batch["text"]), params_bc.value["common"])
            text_indices = pairs.words.text[pairs.rare]
            columns = {
                _ROW_HASH_COLUMN: batch[_ROW_HASH_COLUMN].take(text_indices),
                "first": np.diff(text_indices, prepend=-1) > 0,
            }
            yield pa.record_batch(columns | pairs.rare_rows())

    def score_partition(batches):
        params = params_bc.value
        for batch in batches:
            word_stats = _word_stats_to_numpy(batch)
            other_hashes = batch["other"].to_numpy()
            key_params, other_ids = _compute_word_parameters(
                word_stats, params
            ), _Common(*params["common"]).ids(other_hashes)
            key_is_first = batch["leads"].to_numpy(zero_copy_only=False)[:, None]
            pair_params = {
                role: np.where(
                    is_key, key_params[role], params[role].take(other_ids, axis=0)
                )
                for role, is_key in (("before", key_is_first), ("word", ~key_is_first))
            }
            counts, is_resolved = (
                batch["n"].fill_null(0).to_numpy(),
                other_ids != _RARE_ID,
            )
            columns = {name: batch[name] for name in (_ROW_HASH_COLUMN, "first")}
            columns["cost"] = np.zeros(len(batch), np.int64)
            resolved_params = {
                role: values[is_resolved] for role, values in pair_params.items()
            }
            columns["cost"][is_resolved] = _compute_pair_costs(
                resolved_params, counts[is_resolved], params
            )
            columns["word_cost"] = _quantize_costs(
                pair_params["word"][:, int(params["counted"])]
            )
            for name, values in zip(
                pending_columns, (other_hashes, counts, word_stats[_CONTINUATIONS])
            ):
                columns[name] = pa.array(values, mask=is_resolved)
            yield pa.record_batch(columns)

    key_schema = f"{_ROW_HASH_COLUMN} long, first boolean"
    pending_columns = ("word", "n", "continuations")
    count_map = when(col("leads"), col("as_first")).otherwise(col("as_last"))
    pair_count = try_element_at(count_map, col("other"))
    # Without a shuffle between the two Python steps, each task would start a second Python worker,
    # which would hold its memory for the rest of the application.
    joined = attach(rare_pairs.drop("both_rare"), rare_words.hint("merge"), ["word"])
    with_counts = joined.withColumn("n", pair_count)
    schema = f"{key_schema}, cost long, word_cost long, word long, n long, continuations long"
    scored = with_counts.drop("word", "as_first", "as_last").mapInArrow(
        score_partition, schema
    )
    return scored.groupBy(_ROW_HASH_COLUMN, *pending_columns).agg(
        *(F.sum(name).alias(name) for name in ("cost", "word_cost")),
        count_if("first").alias("copies"),
        F.count("*").alias("times"),
    )


def _finalize_rare_costs(
    partial_costs: DataFrame, rare_words: DataFrame, params_bc
) -> DataFrame:
    """Score the pairs deferred by ``_score_by_rare_word``; sum bigram and unigram costs by text."""

    def score_partition(batches):
        for batch in batches:
            pair_params = _compute_word_parameters(
                _word_stats_to_numpy(batch), params_bc.value
            )
            costs = _compute_pair_costs(
                pair_params, batch["n"].to_numpy(), params_bc.value
            )
            columns = {
                _ROW_HASH_COLUMN: batch[_ROW_HASH_COLUMN],
                "cost": costs * batch["times"].to_numpy(),
            }
            yield pa.record_batch(columns)

    contexts = rare_words.select("word", *_WORD_STATS_COLUMNS[_TOTAL:])
    pending_pairs = partial_costs.filter(col("word").isNotNull()).drop(
        "cost", "word_cost", "copies"
    )
    remaining_costs = attach(pending_pairs, contexts, ["word"]).mapInArrow(
        score_partition, f"{_ROW_HASH_COLUMN} long, cost long"
    )
    # Duplicate rows have equal costs and one first rare pair each, so divide by the copy count.
    per_row_costs = (
        F.expr(f"sum({name}) div sum(copies) AS rare_{name}")
        for name in ("cost", "word_cost")
    )
    return (
        partial_costs.unionByName(remaining_costs, allowMissingColumns=True)
        .groupBy(_ROW_HASH_COLUMN)
        .agg(*per_row_costs)
    )


def _build_lookup_requests(
    documents: DataFrame, num_shards: int, params_bc, metrics_fn: Callable
) -> DataFrame:
    """For each chunk, emit a row of (pair, text) postings per shard and one row of per-text data.

    ``balance`` is a checksum: it sums to zero over a chunk's rows only if they all come from the
    same task attempt.
    """

    def extract_pairs(batch):
        words = Words(batch["text"])
        pairs = _WordPairs(words, params_bc.value["common"])
        unigram_probs = params_bc.value["word"].take(
            2 * pairs.ids[~pairs.rare] + params_bc.value["counted"]
        )
        columns = {name: batch[name] for name in batch.column_names if name != "text"}
        columns |= metrics_fn(words) | {"n_words": words.counts}
        columns["common_pairs"] = segment_sums(~pairs.rare, words.offsets)
        columns["word_cost"] = segment_sums(
            _quantize_costs(unigram_probs), counts_to_offsets(columns["common_pairs"])
        )
        return pa.record_batch(columns), pairs.common_hashes()

    def score_frequent_pairs(texts, postings):
        """Return the texts with their frequent-pair ``cost``, and the remaining postings."""
        postings <<= _TEXT_BITS
        postings |= np.repeat(np.arange(len(texts)), texts["common_pairs"].to_numpy())
        postings.sort()
        text_costs = np.zeros(len(texts), np.int64)
        remaining_postings = []
        for block in np.array_split(postings, len(postings) // _POSTINGS_PER_BLOCK + 1):
            starts = run_starts(block >> _TEXT_BITS)
            hashes = block[starts] >> _TEXT_BITS
            run_lengths = np.diff(starts, append=len(block))
            counts = _lookup_counts(hashes, *params_bc.value["frequent"])
            is_frequent = counts > 0
            pair_costs = _compute_common_pair_costs(
                hashes[is_frequent], counts[is_frequent], params_bc.value
            )
            frequent_mask = np.repeat(is_frequent, run_lengths)
            np.add.at(
                text_costs,
                block[frequent_mask] & _TEXT_MASK,
                np.repeat(pair_costs, run_lengths[is_frequent]),
            )
            remaining_postings.append(block[~frequent_mask])
        return texts.append_column("cost", pa.array(text_costs)), np.concatenate(
            remaining_postings
        )

    def build_requests(batches):
        chunks = starmap(
            score_frequent_pairs,
            _iter_chunks(map(extract_pairs, slice_batches(batches))),
        )
        for chunk_index, (texts, postings) in enumerate(chunks):
            shard_ids, offsets = _split_by_shard(postings >> _TEXT_BITS, num_shards)
            partition_id = TaskContext.get().partitionId()
            checksum = zlib.crc32(texts["word_cost"].to_numpy())
            yield pa.record_batch(
                {
                    "shard": np.append(
                        shard_ids, hash((partition_id, chunk_index)) % num_shards
                    ),
                    "chunk": np.full(len(offsets), partition_id << 32 | chunk_index),
                    "balance": np.append(np.diff(offsets), -len(postings))
                    * (checksum | 1),
                    "hashes": pack_deltas(postings, np.append(offsets, len(postings))),
                    "texts": pa.array(
                        [None] * len(shard_ids) + [_serialize_batch(texts)]
                    ),
                }
            )

    schema = "shard long, chunk long, balance long, hashes binary, texts binary"
    return documents.mapInArrow(build_requests, schema)


def _serve_lookup_requests(
    requests: DataFrame, pairs: DataFrame, params_bc
) -> DataFrame:
    """Stream each shard's requests against its stored counts and return the cost per text."""

    def build_responses(
        request_batch: pa.RecordBatch, shard_arrays: tuple
    ) -> pa.RecordBatch:
        postings, offsets = unpack_deltas(request_batch["hashes"])
        hashes = postings >> _TEXT_BITS
        costs = _compute_common_pair_costs(
            hashes, _lookup_counts(hashes, *shard_arrays), params_bc.value
        )
        request_indices = np.repeat(np.arange(len(request_batch)), np.diff(offsets))
        entries = np.sort(
            (request_indices << _TEXT_BITS | postings & _TEXT_MASK) << _COST_BITS
            | costs
        )
        starts = run_starts(entries >> _COST_BITS)
        group_keys = entries[starts] >> _COST_BITS
        text_costs = segment_sums(
            entries & (2**_COST_BITS - 1), np.append(starts, len(entries))
        )
        offsets = np.searchsorted(
            group_keys >> _TEXT_BITS, np.arange(len(request_batch) + 1)
        )
        packed_text_indices = pack_deltas(group_keys & _TEXT_MASK, offsets)
        columns = {name: request_batch[name] for name in ("chunk", "balance", "texts")}
        return pa.record_batch(
            {
                **columns,
                "scored": packed_text_indices,
                "costs": pack(text_costs, offsets),
            }
        )

    def serve_partition(batches):
        shard_cache = {}
        empty_shard = (np.zeros(0, np.int64),) * 2
        for batch in slice_batches(batches, "hashes"):
            shard_ids = batch["shard"].to_numpy()
            offsets = np.append(run_starts(shard_ids), len(shard_ids))
            for start, end in zip(offsets, offsets[1:]):
                rows = batch[start:end]
                if rows["counts"][0].is_valid:
                    hashes = unpack_deltas(rows["hashes"][:1])[0]
                    shard_cache = {
                        shard_ids[start]: (hashes, unpack(rows["counts"][:1])[0])
                    }
                    rows = rows[1:]
                if len(rows):
                    yield build_responses(
                        rows, shard_cache.get(shard_ids[start], empty_shard)
                    )

    combined = requests.unionByName(pairs, allowMissingColumns=True)
    sorted_by_shard = combined.repartition("shard").sortWithinPartitions(
        "shard", asc_nulls_first("chunk")
    )
    schema = "chunk long, balance long, texts binary, scored binary, costs binary"
    return sorted_by_shard.mapInArrow(serve_partition, schema)


def _sum_lookup_responses(replies: pa.Table) -> pa.Table:
    text_payloads = replies["texts"].drop_null()
    if len(text_payloads) != 1 or replies["balance"].to_numpy().sum():
        raise RuntimeError(
            "the replies for a chunk stem from different attempts of its task"
        )
    texts = pa.table(_deserialize_batch(text_payloads[0]))
    text_costs = texts["cost"].to_numpy().copy()
    text_indices, _ = unpack_deltas(replies["scored"].combine_chunks())
    np.add.at(text_costs, text_indices, unpack(replies["costs"].combine_chunks())[0])
    return texts.drop_columns(["common_pairs", "cost"]).append_column(
        "cost", pa.array(text_costs)
    )


def _cost_to_perplexity(cost_column: str) -> Column:
    total_cost = col(cost_column) + zeroifnull(f"rare_{cost_column}")
    return exp(try_divide(total_cost / _UNITS_PER_NAT, "n_words"))


def _broadcast_parameters(model: PairModel, counted: bool) -> Broadcast:
    frequent = (model.frequent_hashes, model.frequent_counts)
    lookups = {"common": tuple(_Common.of(model.common_hashes)), "frequent": frequent}
    return model.pairs.sparkSession.sparkContext.broadcast(
        _estimate_parameters(model, counted) | lookups
    )


def _score_rare_pairs(
    rare_pairs: DataFrame, model: PairModel, params_bc: Broadcast
) -> DataFrame:
    with low_resource_usage(rare_pairs.sparkSession):
        partial_costs = materialize(
            _score_by_rare_word(rare_pairs, model.rare_words, params_bc)
        )
        costs = materialize(
            _finalize_rare_costs(partial_costs, model.rare_words, params_bc)
        )
    release(partial_costs)
    return costs


def _score_common_pairs(
    documents: DataFrame,
    model: PairModel,
    params_bc: Broadcast,
    metrics_fn: Callable[[Words], dict],
    metric_columns: Iterable[str],
) -> DataFrame:
    spark = documents.sparkSession
    schema = StructType(list(documents.drop("text").schema))
    for name in (*metric_columns, "n_words", "word_cost", "cost"):
        schema.add(name, "long")
    responses = _serve_lookup_requests(
        _build_lookup_requests(documents, model.shards, params_bc, metrics_fn),
        model.pairs,
        params_bc,
    )
    with low_resource_usage(spark), unless_set(spark, _FULL_RETRY_CONF):
        return materialize(
            responses.groupBy("chunk").applyInArrow(_sum_lookup_responses, schema)
        )


def _combine_costs(
    common: DataFrame, rare: DataFrame, params_bc: Broadcast
) -> DataFrame:
    """Combine common and rare pair costs into perplexities, then release all three inputs."""
    joined = attach(common, rare, [_ROW_HASH_COLUMN]).withColumns(
        {
            "perplexity": _cost_to_perplexity("cost"),
            "word_perplexity": _cost_to_perplexity("word_cost"),
        }
    )
    scores = materialize(joined.drop("cost", "word_cost", *rare.columns))
    release(common, rare)
    params_bc.destroy()
    release_unused_memory()
    return scores


def compute_perplexities(
    documents: DataFrame,
    model: PairModel,
    counted: bool = True,
    metrics_fn: Callable[[Words], dict] = lambda words: {},
    metric_columns: Iterable[str] = (),
) -> DataFrame:
    """Replace the ``text`` column with ``n_words``, ``perplexity`` and ``word_perplexity``.

    ``word_perplexity`` uses only the unigram model, so duplicate texts do not affect it. Both
    perplexities are null for a text with no words. ``counted`` means the model was fitted on these
    texts. Each pair is then scored leave-one-out, so that gibberish does not get a low perplexity
    from its own counts.

    ``metrics_fn`` can compute extra integer ``metric_columns`` from the already tokenized words.
    """
    if not (counted or model.single_pairs):
        raise ValueError(
            "a model without its single pairs can only score the counted texts"
        )
    documents = _with_row_hash(documents)
    params_bc = _broadcast_parameters(model, counted)
    rare_costs = _score_rare_pairs(
        _extract_rare_pairs(documents, params_bc), model, params_bc
    )
    return _combine_costs(
        _score_common_pairs(documents, model, params_bc, metrics_fn, metric_columns),
        rare_costs,
        params_bc,
    )


def compute_in_sample_perplexities(
    documents: DataFrame,
    metrics_fn: Callable[[Words], dict] = lambda words: {},
    metric_columns: Iterable[str] = (),
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Score documents as in ``compute_perplexities``, using a temporary model fitted on them.

    The texts are tokenized three times: to count words, to count pairs and to score common-word
    pairs. Rare pairs are reused from the counting pass.
    """
    documents = _with_row_hash(documents)
    model, packed_rare_pairs = _fit_model_with_rare_pairs(
        documents, MAX_FREQUENT_PAIRS, common_words, single_pairs=False
    )
    params_bc = _broadcast_parameters(model, counted=True)
    rare_costs = _score_rare_pairs(
        _unpack_rare_pairs(packed_rare_pairs), model, params_bc
    )
    release(packed_rare_pairs, model.rare_words)
    common_costs = _score_common_pairs(
        documents, model, params_bc, metrics_fn, metric_columns
    )
    release(model.pairs)
    return _combine_costs(common_costs, rare_costs, params_bc)
