"""Detect benchmark passages in training documents, tolerating a few word substitutions.

The same rule applies to items of any length. A *window* is 13 consecutive words of an item, or the
whole item if it is shorter. A text matches a window if, in some alignment, at least 11/13 of the
window's words equal the text's; words past either end of the text count as mismatches. Comparison
ignores case and punctuation, and in scripts without spaces each character is a word.

Candidates come from a join on spaced seeds and are verified by comparing the words around each hit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from deckspark.llm.corpus import ROW_KEY_COLUMNS, row_keys, anti_join_documents
from deckspark.llm.spaced_seeds import (
    SpacedSeeds,
    extract_item_seeds,
    build_bloom_filter,
    extract_text_keys,
    widen_seeds,
)
from deckspark.plans.joins import attach
from deckspark.plans.staging import (
    with_columns_evaluated_once,
    materialize,
    materialize_with_metrics,
    materialize_lookup,
    release,
    repartition_small_input,
)
from deckspark.session import low_resource_usage

# Seeds with more benchmark occurrences than this are hot keys (``crowded``). Does not affect results.
MOST_SHARING_A_SEED = 8

_CONTEXT_COLUMNS = ("item_word", "item_around", "n_words")


@dataclass(frozen=True)
class _Index:
    """A benchmark's seed index: keyed ``rows``, their count (``size``) and the window ``widths``."""

    rows: DataFrame
    seeds: SpacedSeeds
    size: int
    widths: list[int]

    @classmethod
    def of(cls, benchmark: DataFrame, seeds: SpacedSeeds) -> "_Index":
        item_seeds = materialize(
            extract_item_seeds(benchmark.select("item_id", "text").distinct(), seeds)
        )
        hot_counts = (
            item_seeds.groupBy("seed")
            .count()
            .filter(col("count") > MOST_SHARING_A_SEED)
        )
        hot_seeds = materialize_lookup(hot_counts.select("seed"))
        rare_rows, hot_rows = (
            attach(item_seeds, hot_seeds, ["seed"], how)
            for how in ("left_anti", "inner")
        )
        combined = rare_rows.withColumn("crowded", lit(False)).unionByName(
            widen_seeds(hot_rows, seeds).withColumn("crowded", lit(True))
        )
        rows, metrics = materialize_with_metrics(
            combined.withColumnsRenamed({"word": "item_word", "around": "item_around"}),
            size=count("*"),
            widths=bit_or(_bit_mask(least("n_words", lit(seeds.window)))),
        )
        release(item_seeds, hot_seeds)
        widths = [
            n for n in range(1, seeds.window + 1) if (metrics["widths"] or 0) >> n & 1
        ]
        return cls(rows, seeds, metrics["size"], widths)

    def by_item(self) -> DataFrame:
        """Build a lookup from each key to every ``item_id`` that has it."""
        return self._lookup(self.rows.select("key", "item_id", *_CONTEXT_COLUMNS))

    def folded(self) -> DataFrame:
        """Build a lookup that collapses the items sharing a widened key into one ``group`` row.

        A widened key covers all the words a window needs, so any of its items can verify a hit.
        """
        rows = self.rows.withColumn("group", xxhash64("item_id"))
        hot_items = rows.filter("crowded").groupBy("key", "group")
        contexts_by_key = hot_items.agg(
            F.min(struct(*_CONTEXT_COLUMNS)).alias("one")
        ).groupBy("key")
        groups = contexts_by_key.agg(
            bit_xor("group").alias("group"), F.min("one").alias("one")
        )
        singletons = rows.filter(~col("crowded")).select(
            "key", "group", *_CONTEXT_COLUMNS
        )
        return self._lookup(
            singletons.unionByName(groups.select("key", "group", "one.*"))
        )

    def members(self, group_lookup: DataFrame) -> DataFrame:
        """Map each ``group`` in the lookup built by ``folded`` to its ``item_id`` values."""
        items = self.rows.select("key", "item_id", "crowded")
        grouped_items = attach(
            items.filter("crowded"),
            group_lookup.select("key", "group"),
            ["key"],
            "inner",
        )
        singletons = items.withColumn("group", xxhash64("item_id"))
        return (
            singletons.unionByName(grouped_items).select("group", "item_id").distinct()
        )

    def _lookup(self, df: DataFrame) -> DataFrame:
        return materialize_lookup(df, 72 + 8 * self.seeds.context)


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))


def _width_and_tolerance(seeds: SpacedSeeds) -> tuple[Column, Column]:
    width = least("n_words", lit(seeds.window))
    return width, floor(width * seeds.substitutions / seeds.window)


def _matched_window_mask(seeds: SpacedSeeds) -> Column:
    """Restrict a hit's ``equal`` bitmask to the windows that meet the match threshold."""
    width, max_mismatches = _width_and_tolerance(seeds)
    item_start = seeds.window - 1 - col("item_word")
    first_start = greatest(item_start, lit(0))
    last_start = least(item_start + col("n_words") - width, lit(seeds.window - 1))

    def merge_window(acc: Column, start: Column) -> Column:
        matched_bits = col("equal").bitwiseAND(
            (_bit_mask(width) - 1) * _bit_mask(start)
        )
        is_match = bit_count(matched_bits) >= width - max_mismatches
        return acc.bitwiseOR(when(is_match, matched_bits).otherwise(0))

    return aggregate(
        sequence(first_start, last_start), lit(0).cast("long"), merge_window
    )


def _seed_hits(documents: DataFrame, index: _Index, lookup: DataFrame) -> DataFrame:
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        build_bloom_filter(index.rows, index.size)
    )
    texts = repartition_small_input(documents.select("doc_id", *row_keys(), "text"))
    return attach(
        extract_text_keys(texts, index.seeds, index.widths, bloom_filter),
        lookup,
        ["key"],
        "inner",
    )


def _find_verified_hits(
    documents: DataFrame, index: _Index, lookup: DataFrame
) -> DataFrame:
    word_matches = zip_with(
        "around",
        "item_around",
        lambda doc_word, item_word: (doc_word == item_word).cast("long"),
    )
    match_mask = aggregate(
        reverse(word_matches), lit(0).cast("long"), lambda acc, bit: 2 * acc + bit
    )
    hits = with_columns_evaluated_once(
        _seed_hits(documents, index, lookup), equal=match_mask
    )
    return with_columns_evaluated_once(
        hits, quoted=_matched_window_mask(index.seeds)
    ).filter(col("quoted") != 0)


def _find_hits_by_item(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    index = _Index.of(benchmark, seeds)
    hits = _find_verified_hits(documents, index, index.by_item())
    release(index.rows)
    return hits


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return verified hits, each aligning ``word`` of ``doc_id`` with ``item_word`` of ``item_id``.

    Word positions are zero-based. Texts and items that are null or have no words never match, and
    duplicate rows in either table count once.
    """
    hits = _find_hits_by_item(documents, benchmark, seeds)
    positions = hits.select("doc_id", "word", "item_id", "item_word", *ROW_KEY_COLUMNS)
    return positions.distinct().drop(*ROW_KEY_COLUMNS)


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the ``find_benchmark_overlaps`` hits as spans, one per item-to-text alignment.

    ``first_word`` to ``last_word`` of ``doc_id`` match ``item_id`` starting at ``item_word``.
    ``equal_words`` counts the equal words within matched windows, and ``item_share`` is that count
    as a fraction of the item's length. Documents and items with no overlap produce no rows.
    """
    positions = explode(sequence(lit(0), lit(seeds.context - 1)))
    matched_words = (
        _find_hits_by_item(documents, benchmark, seeds)
        .select(
            "*",
            (col("word") - col("item_word")).alias("offset"),
            positions.alias("place"),
        )
        .filter(getbit("quoted", "place") == 1)
        .withColumn("word", col("word") + col("place") - (seeds.window - 1))
    )
    spans = matched_words.groupBy(
        "doc_id", *ROW_KEY_COLUMNS, "item_id", "n_words", "offset"
    ).agg(
        F.min("word").alias("first_word"),
        F.max("word").alias("last_word"),
        count_distinct("word").alias("equal_words"),
    )
    return spans.select(
        "doc_id",
        "first_word",
        "last_word",
        "item_id",
        (col("first_word") - col("offset")).alias("item_word"),
        "equal_words",
        (col("equal_words") / col("n_words")).alias("item_share"),
    )


def _find_matched_items(
    documents: DataFrame, index: _Index, group_lookup: DataFrame
) -> DataFrame:
    groups = (
        _find_verified_hits(documents, index, group_lookup)
        .select(*ROW_KEY_COLUMNS, "group")
        .distinct()
    )
    return attach(groups, index.members(group_lookup), ["group"], "inner")


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matching ``item_ids`` for every row.

    Each row is checked on its own full text, even if its id is null or duplicated. Null or empty
    text is clean, and other columns are ignored. An empty benchmark flags nothing, and empty input
    returns no rows. Even single-word items are matched; use ``compute_item_exposure`` to find items
    that are too common to be meaningful.
    """
    with low_resource_usage(documents.sparkSession):
        index = _Index.of(benchmark, seeds)
        group_lookup = index.folded()
        item_ids = array_sort(collect_set("item_id")).alias("item_ids")
        items_per_doc = (
            _find_matched_items(documents, index, group_lookup)
            .groupBy(ROW_KEY_COLUMNS)
            .agg(item_ids)
        )
        contaminated = materialize_lookup(items_per_doc, 64 + 8 * F.size("item_ids"))
    release(index.rows, group_lookup)
    return attach(
        documents.select("doc_id", *row_keys()), contaminated, ROW_KEY_COLUMNS
    ).select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` considers clean, with all columns unchanged."""
    with low_resource_usage(documents.sparkSession):
        index = _Index.of(benchmark, seeds)
        group_lookup = index.folded()
        clean_docs = anti_join_documents(
            documents, _find_verified_hits(documents, index, group_lookup)
        )
    release(index.rows, group_lookup)
    return clean_docs


def compute_item_exposure(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the match criteria and matching document count for every ``item_id``, including null.

    ``checked`` is false only for items with no words. Other items are matched in windows of
    ``window_words`` words, of which ``needed_words`` must be equal. ``n_documents`` counts distinct
    matching rows. An id with several texts is described by the longest and can match through any.
    """
    with low_resource_usage(documents.sparkSession):
        index = _Index.of(benchmark, seeds)
        group_lookup = index.folded()
        matches = (
            _find_matched_items(documents, index, group_lookup)
            .select("item_id", *ROW_KEY_COLUMNS)
            .distinct()
        )
        combined = benchmark.select("item_id", lit(0).cast("long").alias("n_words"))
        for df in index.rows.select("item_id", "n_words"), matches:
            combined = combined.unionByName(df, allowMissingColumns=True)
        aggregates = F.max("n_words").alias("n_words"), count(ROW_KEY_COLUMNS[0]).alias(
            "n_documents"
        )
        item_stats = materialize(combined.groupBy("item_id").agg(*aggregates))
    release(index.rows, group_lookup)
    width, max_mismatches = _width_and_tolerance(seeds)
    return item_stats.select(
        "item_id",
        (col("n_words") > 0).alias("checked"),
        "n_words",
        width.alias("window_words"),
        (width - max_mismatches).alias("needed_words"),
        "n_documents",
    )
