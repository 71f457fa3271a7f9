"""Multi-index Hamming join: find all pairs of signatures within a given Hamming distance.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
If two signatures of m chunks differ in fewer than m * (e + 1) symbols, some chunk differs in at
most e. Each chunk is therefore indexed once for every way to mask e of its symbols, which
guarantees that close signatures share at least one join key.

Input rows have a unique ``node`` and a ``signature``, an array with one long per chunk.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from deckspark.plans.components import connected_components
from deckspark.plans.joins import attach
from deckspark.plans.staging import (
    repartition_for_write,
    materialize,
    materialize_lookup,
    release,
)

CHUNK_SYMBOLS = 5
SYMBOL_BITS = 11
# Each symbol has a carry bit above it, which a mismatch sets so that it can be counted.
LANE_BITS = SYMBOL_BITS + 1
MEMBERS_PER_TILE = 512
CROWDED_MEMBERS = 64
# The radius includes a margin for variance; most true matches lie within this fraction of it.
USUAL_SHARE = 0.6
KEYS_PER_TASK = 2**20
MAX_TASKS = 2**17

_SYMBOL_MASK = 2**SYMBOL_BITS - 1


def _repeat_in_lanes(value: int, lanes) -> int:
    return sum(value << (LANE_BITS * lane) for lane in lanes)


@dataclass(frozen=True)
class SignatureLayout:
    """The number of ``chunks`` per signature and of ``errors`` the index tolerates per chunk."""

    chunks: int
    errors: int

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * CHUNK_SYMBOLS

    @property
    def radius(self) -> int:
        """The maximum distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def close(self, column: str, other: str, radius_fraction: float = 1.0) -> Column:
        """Test whether two signature columns are within distance ``radius_fraction * radius``."""
        symbol_mask, carry_mask = (
            _repeat_in_lanes(value, range(CHUNK_SYMBOLS))
            for value in (_SYMBOL_MASK, _SYMBOL_MASK + 1)
        )
        # Loop over the array: compiling one term per chunk uses a lot of executor native memory.
        chunk_distances = f"zip_with({column}, {other}, (a, b) -> bit_count(((a ^ b) + {symbol_mask}) & {carry_mask}))"
        return (
            expr(f"aggregate({chunk_distances}, 0, (total, n) -> total + n)")
            <= radius_fraction * self.radius
        )


def index(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Explode each row into one bucket ``key`` per chunk and combination of masked symbols."""
    lane_combinations = combinations(range(CHUNK_SYMBOLS), layout.errors)
    masks = array(
        *(lit(_repeat_in_lanes(2**LANE_BITS - 1, lanes)) for lanes in lane_combinations)
    )
    chunks = signatures.select("*", posexplode("signature").alias("number", "chunk"))
    variants = chunks.select("*", explode(masks.cast("array<long>")).alias("blank"))
    key = xxhash64("number", col("chunk").bitwiseOR(col("blank")))
    return variants.select(*signatures.columns, key.alias("key"))


def _null_family() -> Column:
    return lit(None).cast("long").alias("family")


def _is_matching_pair(layout: SignatureLayout) -> Column:
    is_same_family = coalesce(col("family") == col("other_family"), lit(True))
    return is_same_family & layout.close("signature", "other_signature")


def _pairs_across(
    entries: DataFrame, layout: SignatureLayout, tile_members: int
) -> DataFrame:
    """Find close pairs of ``index`` entries with different labels and no ``family`` mismatch.

    Members with a bucket's most frequent label are never compared with each other. Large buckets
    are split into tiles across tasks, and members with other labels are replicated to every tile.
    """
    label_counts = entries.groupBy("key", "label").count()
    buckets = label_counts.groupBy("key").agg(
        count("*").alias("labels"),
        max_by("label", "count").alias("commonest"),
        ceil(F.sum("count") / tile_members).alias("tiles"),
    )
    mixed_buckets = materialize_lookup(
        repartition_for_write(buckets.filter(col("labels") > 1).drop("labels")), 48
    )
    members = entries.join(mixed_buckets, "key")
    has_top_label = col("label") == col("commonest")

    all_tiles = explode(sequence(lit(0).cast("long"), col("tiles") - 1))
    replicated = members.filter(~has_top_label).withColumn("tile", all_tiles)
    tiled = members.select(
        "key",
        pmod(xxhash64("node"), col("tiles")).alias("tile"),
        col("node").alias("other"),
        when(~has_top_label, col("label")).alias("other_label"),
        col("signature").alias("other_signature"),
        col("family").alias("other_family"),
    )
    is_canonical_order = coalesce(col("label") < col("other_label"), lit(True))
    matches = replicated.join(tiled, ["key", "tile"]).filter(
        is_canonical_order & _is_matching_pair(layout)
    )
    pair_columns = least("node", "other").alias("node"), greatest(
        "node", "other"
    ).alias("other")
    pairs = materialize(repartition_for_write(matches.select(*pair_columns).distinct()))
    release(mixed_buckets)
    return pairs


def find_close_pairs(
    signatures: DataFrame, layout: SignatureLayout, tile_members: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Return all pairs ``node < other`` within the layout's radius.

    For large cliques, use ``find_close_components`` instead.
    """
    labelled = signatures.select(
        "node", "signature", col("node").alias("label"), _null_family()
    )
    return _pairs_across(index(labelled, layout), layout, tile_members)


def _build_node_lookup(nodes: DataFrame, layout: SignatureLayout) -> DataFrame:
    return materialize_lookup(nodes, 64 + 8 * (layout.chunks + size("hubs")))


def _assign_hubs(
    signatures: DataFrame, layout: SignatureLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes that share a bucket, and those buckets, each with a ``crowded`` flag.

    A bucket's hub is its minimum node id, and oversized buckets are flagged ``crowded``. Each node
    lists the ``hubs`` of its buckets and is flagged if any of those buckets is.
    """
    # Signatures are compact, so scan partitioning would give a task too many keys to aggregate.
    num_keys = signatures.count() * layout.chunks * comb(CHUNK_SYMBOLS, layout.errors)
    num_partitions = max(
        num_keys // KEYS_PER_TASK,
        signatures.sparkSession.sparkContext.defaultParallelism,
    )
    entries = index(signatures.repartition(min(num_partitions, MAX_TASKS)), layout)
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    is_oversized = (col("size") > CROWDED_MEMBERS).alias("crowded")
    shared_buckets = buckets.filter(col("size") > 1).select("key", "hub", is_oversized)
    shared_buckets = materialize_lookup(repartition_for_write(shared_buckets))
    buckets_by_node = (
        index(signatures, layout).join(shared_buckets, "key").groupBy("node")
    )
    hubs = buckets_by_node.agg(
        collect_set("hub").alias("hubs"), bool_or("crowded").alias("crowded")
    )
    return (
        _build_node_lookup(
            repartition_for_write(signatures.join(hubs, "node")), layout
        ),
        shared_buckets,
    )


def _find_loose_hubs(nodes: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Find each ``hub`` for which most ``crowded`` nodes lie beyond the typical match distance.

    The remaining hubs belong to cliques, which the node-to-hub comparison connects cheaply.
    """
    hub_edges = nodes.filter("crowded").select(
        "signature", explode("hubs").alias("hub")
    )
    hubs = nodes.select("node", "signature").toDF("hub", "hub_signature")
    near_fraction = avg(
        layout.close("signature", "hub_signature", USUAL_SHARE).cast("int")
    ).alias("near")
    hub_stats = (
        attach(hub_edges, hubs, ["hub"], "inner").groupBy("hub").agg(near_fraction)
    )
    return hub_stats.filter(col("near") < 0.5).select("hub")


def _split_buckets_by_family(
    nodes: DataFrame, buckets: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Index the nodes, re-keying the oversized ``buckets`` so that each family gets its own."""
    entries = index(nodes, layout).join(buckets.drop("hub"), "key", "left")
    key = when(col("crowded"), xxhash64("key", "family")).otherwise(col("key"))
    return entries.withColumn("key", key).drop("crowded")


def find_close_components(
    signatures: DataFrame,
    layout: SignatureLayout,
    tile_members: int = MEMBERS_PER_TILE,
    families: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the components of ``find_close_pairs`` as ``node, root``, without enumerating pairs.

    Nodes are first compared only with their buckets' hubs, which connects cliques of any size. The
    all-pairs search then runs only between nodes that are still unconnected. Roots have no row.

    An oversized bucket of dissimilar nodes would still need a quadratic number of comparisons. The
    optional ``families`` callback clusters the ``node`` values of such buckets into components with
    no true matches between them. These buckets are then split by family, and nodes from different
    families are never paired.
    """
    candidates, buckets = _assign_hubs(signatures.select("node", "signature"), layout)
    loose_buckets = buckets.filter("crowded").join(
        _find_loose_hubs(candidates, layout), "hub"
    )
    loose_buckets = materialize_lookup(repartition_for_write(loose_buckets))
    staged = [candidates, buckets, loose_buckets]
    nodes = candidates.select("*", _null_family())
    if families and not loose_buckets.isEmpty():
        members = index(candidates.select("node", "signature"), layout).join(
            loose_buckets, "key"
        )
        loose_nodes = materialize(
            repartition_for_write(members.select("node").distinct())
        )
        family_roots = families(loose_nodes)
        with_family = candidates.join(
            loose_nodes.withColumn("family", col("node")), "node", "left"
        )
        with_family = with_family.join(family_roots, "node", "left").withColumn(
            "family", coalesce("root", "family")
        )
        nodes = _build_node_lookup(with_family.drop("root"), layout)
        staged += [loose_nodes, family_roots, nodes]

    hubs = nodes.select("node", "signature", "family")
    hubs = hubs.toDF("other", "other_signature", "other_family")
    hub_edges = nodes.select(
        "node", "signature", "family", explode("hubs").alias("other")
    )
    hub_matches = attach(hub_edges, hubs, ["other"], "inner").filter(
        _is_matching_pair(layout)
    )
    components = connected_components(hub_matches.select("node", "other"))

    label = coalesce("root", "node").alias("label")
    labelled = nodes.join(components, "node", "left").select(
        "node", "signature", "family", label
    )
    missed_pairs = _pairs_across(
        _split_buckets_by_family(labelled, buckets, layout), layout, tile_members
    )
    if not missed_pairs.isEmpty():
        staged.append(components)
        components = connected_components(components.union(missed_pairs))
    release(*staged, missed_pairs)
    return components
