"""Finding licences and their notices in documents, with SQL functions only.

Texts become word pairs, the shingles. Overlapping windows of them get MinHash bands, which are
joined to the bands of the templates' windows. Enough collisions retrieve a template, unless they
are due to stray pairs such as "of the". The template is then verified by the exact share of its
shingles that the text contains around that place.

A text's windows overlap so that any three shingles in a row lie in one of them. A quotation thus
has windows of a known least Jaccard similarity to some of its template's, and the bands follow from
that and the permitted chance of a miss. A short notice needs all its windows in many bands. A whole
licence is cut into tiles, of which a quotation leaves so many intact that one band each will do,
and that a few stock phrases can be told from a quotation by their number.
"""

from math import ceil, log
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from deckspark.llm.corpus import ROW_KEY_COLUMNS, row_keys
from deckspark.plans.joins import (
    attach,
    join_sparse_lookup,
    build_bloom_filter,
    split_by_bloom_filter,
)
from deckspark.plans.staging import (
    with_columns_evaluated_once,
    is_broadcast,
    materialize_lookup,
    release,
)

WINDOW_SIZE = 4
STRIDE = 2
ROWS_PER_BAND = 2
MISS_PROBABILITY = 1e-4
MIN_CONTAINMENT = 0.8

# A number such as 2.1 is one word, and 2.0 is the word 2.
_WORD_PATTERN = r"([\p{L}\p{N}]++(?:(?<=\d)\.[1-9]\d*+)?)(?:(?<=\d)\.0(?!\d))?"
_VERSIONED_ID_PATTERN = r"^(.+)-(\d+(?:\.[1-9]\d*|(?=\.0$)))(?:\.0)?$"
_RUN_LENGTH = WINDOW_SIZE - STRIDE + 1
_SHINGLE_COLUMNS = [f"shingle_{place}" for place in range(WINDOW_SIZE)]
_HASH_BITS = 31
_HASH_MASK = 2**_HASH_BITS - 1


def similarity_lower_bound(template_shingles: int) -> float:
    """The Jaccard similarity that a template is sure to reach with a window of a quotation."""
    shared = min(template_shingles, _RUN_LENGTH)
    return shared / (WINDOW_SIZE + min(template_shingles, WINDOW_SIZE) - shared)


def required_band_count(similarity: float, miss: float = MISS_PROBABILITY) -> int:
    """How many bands make windows this alike collide, but for a chance of ``miss``."""
    return ceil(log(miss) / log(1 - similarity**ROWS_PER_BAND))


def _tokenize(rows: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 1)
    return (
        with_columns_evaluated_once(rows, words=words)
        .drop("text")
        .filter(F.size("words") > 1)
    )


def _build_shingles(words: Column) -> Column:
    starts = sequence(lit(0), F.size(words) - 2)
    return transform(
        starts, lambda start: concat_ws(" ", words[start], words[start + 1])
    )


def _compute_band_keys(
    rows: DataFrame, stride: Column, bands: int, used: Column | None = None
):
    """Replace ``words`` by a row per window and band: its ``start``, shingle hashes and ``key``.

    ``used`` may say for each row how many of the bands it needs.
    """
    words, last = col("words"), F.size("words") - 2
    final = greatest(last + 1 - WINDOW_SIZE, lit(0))
    starts = explode(sequence(lit(0), final + stride - 1, stride))
    places = (F.least(col("start") + place, last) for place in range(WINDOW_SIZE))
    hashes = (
        xxhash64(words[at], words[at + 1]).bitwiseAND(_HASH_MASK) for at in places
    )
    windows = with_columns_evaluated_once(
        rows.withColumn("start", starts), **dict(zip(_SHINGLE_COLUMNS, hashes))
    )

    # Multiplying by an odd number permutes the hashes. A band's numbers are packed into one long.
    random = Random(0)
    odd = sum(1 << _HASH_BITS * row for row in range(ROWS_PER_BAND))
    factors = array(*(lit(random.getrandbits(62) | odd) for _ in range(bands)))
    factors = factors if used is None else F.slice(factors, 1, used)
    key = lit(0)
    for shift in range(0, _HASH_BITS * ROWS_PER_BAND, _HASH_BITS):
        factor = shiftright("factors", shift).bitwiseAND(_HASH_MASK)
        least = F.least(
            *((col(name) * factor).bitwiseAND(_HASH_MASK) for name in _SHINGLE_COLUMNS)
        )
        key = key + shiftleft(least, shift)
    banded = windows.drop("words").select("*", explode(factors).alias("factors"))
    return banded.withColumn("key", key).drop("factors")


def _build_template_index(
    known: DataFrame, bands: int, min_containment: float
) -> DataFrame:
    """The templates' band keys. A quotation shares a ``run`` with ``needed`` of their windows."""
    shingles = col("length") - 1
    missing = floor(shingles * (1 - min_containment) + 1e-9)
    # However the missing shingles are placed, so many of the others stand in a row, and so many
    # tiles lose none.
    run = F.least(floor(shingles / (missing + 1)), lit(_RUN_LENGTH))
    intact = floor(shingles / WINDOW_SIZE) - missing
    tiled = intact > 0
    alike = similarity_lower_bound(WINDOW_SIZE)
    used = (
        when(tiled, F.ceil(required_band_count(alike) / intact))
        .otherwise(bands)
        .cast("int")
    )
    # By the Chernoff bound, fewer tiles collide only with the permitted chance.
    expected = greatest(intact, lit(0)) * (1 - F.pow(1 - alike**ROWS_PER_BAND, used))
    needed = F.ceil(expected - sqrt(-2 * log(MISS_PROBABILITY) * expected))

    planned = known.select(
        "template",
        "length",
        floor(F.size("wanted") * min_containment).alias("fewest_words"),
        run.alias("run"),
        needed.alias("needed"),
        "words",
    )
    windows = _compute_band_keys(
        planned, when(tiled, WINDOW_SIZE).otherwise(1), bands, used
    )
    whole = windows.filter(~tiled | (col("start") + WINDOW_SIZE <= shingles))
    return whole.withColumnsRenamed(
        {name: f"template_{name}" for name in (*_SHINGLE_COLUMNS, "start")}
    )


def _retrieve_candidates(
    texts: DataFrame, known: DataFrame, min_containment: float
) -> DataFrame:
    """Per text, the ``regions`` in which a template may be quoted.

    A region is as long as its template, so verifying all of a text's regions takes linear time.
    """
    shortest = known.agg(F.min(F.size("wanted"))).first()[0] or WINDOW_SIZE
    bands = required_band_count(
        min(similarity_lower_bound(shortest), similarity_lower_bound(WINDOW_SIZE))
    )
    index = materialize_lookup(
        _build_template_index(known, bands, min_containment), 128
    )

    worded = _tokenize(texts).withColumn("n_words", F.size("words"))
    banded = _compute_band_keys(worded, lit(STRIDE), bands)
    if not is_broadcast(index):
        banded, _ = split_by_bloom_filter(
            banded, build_bloom_filter(index, "key"), "key"
        )
    shared = sum(
        col(f"template_{n}").isin(*map(col, _SHINGLE_COLUMNS)).cast("int")
        for n in _SHINGLE_COLUMNS
    )
    fitting = (col("n_words") >= col("fewest_words")) & (shared >= col("run"))
    hits = banded.join(index, "key").filter(fitting)

    start = col("start") - col("start") % col("length")
    per_template = hits.groupBy(*ROW_KEY_COLUMNS, "template", "needed").agg(
        collect_set(struct("template", "length", start.alias("start"))).alias(
            "regions"
        ),
        F.size(collect_set("template_start")).alias("collided"),
    )
    quoted = per_template.filter(col("collided") >= col("needed"))
    per_text = quoted.groupBy(ROW_KEY_COLUMNS).agg(
        flatten(collect_list("regions")).alias("regions")
    )
    retrieved = materialize_lookup(per_text, 64 + 32 * F.size("regions"))
    release(index)
    return retrieved


def _verify_candidates(
    candidates: DataFrame, known: DataFrame, min_containment: float
) -> DataFrame:
    """Per text, the licences of the templates that its regions contain, the best first."""

    def excerpt(region: Column) -> Column:
        first = greatest(region["start"] - region["length"], lit(0))
        words = F.slice("words", first + 1, 3 * region["length"] + WINDOW_SIZE)
        return struct(region["template"].alias("template"), words.alias("excerpt"))

    regions = _tokenize(candidates).select(
        *ROW_KEY_COLUMNS, inline(transform("regions", excerpt))
    )
    paired = attach(regions, known.drop("words"), ["template"], "inner")
    found, size = F.size("found"), F.size("wanted")
    containment = (found / size).alias("containment")
    unsure = (F.size("version") > 0) & ~arrays_overlap("version", "found")
    name = when(unsure, col("other_version")).otherwise(col("license")).alias("license")
    match = struct(name, containment).alias("match")
    ranked = struct((size - found) - found, unsure.alias("unsure"), match)
    in_order = sort_array(collect_list("best"))
    listed = F.filter(in_order, lambda best, place: (place == 0) | ~best["unsure"])
    return (
        with_columns_evaluated_once(
            paired, found=array_intersect("wanted", _build_shingles(col("excerpt")))
        )
        .filter(containment >= min_containment)
        .groupBy(*ROW_KEY_COLUMNS, name)
        .agg(F.min(ranked).alias("best"))
        .groupBy(ROW_KEY_COLUMNS)
        .agg(listed["match"].alias("matches"))
    )


def _prepare_templates(templates: DataFrame) -> DataFrame:
    """Each template's ``wanted`` shingles, and the first of them to end in its ``version``."""
    named = (
        templates.filter(col("license").isNotNull())
        .select("license", "text")
        .distinct()
    )
    worded = _tokenize(named.withColumn("template", xxhash64("license", "text")))
    family, number = (
        regexp_extract("license", _VERSIONED_ID_PATTERN, group) for group in (1, 2)
    )
    rows = with_columns_evaluated_once(
        worded,
        wanted=array_distinct(_build_shingles(col("words"))),
        length=F.size("words"),
        ending=concat(lit(" "), number),
        other_version=format_string("LicenseRef-%s-unknown-version", family),
    )
    stating = F.filter("wanted", lambda shingle: shingle.endswith(col("ending")))
    return rows.withColumn("version", F.slice(stating, 1, 1)).drop("ending")


def _match_templates(
    documents: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    known = materialize_lookup(_prepare_templates(templates), 64 + 48 * col("length"))
    texts = documents.select(*row_keys(), "text")
    retrieved = _retrieve_candidates(texts, known, min_containment)
    candidates = join_sparse_lookup(texts, retrieved, ROW_KEY_COLUMNS, "inner")
    verified = _verify_candidates(candidates, known, min_containment)
    matches = materialize_lookup(verified, 64 + 64 * F.size("matches"))
    release(known, retrieved)
    return matches


def scan_licenses(
    documents: DataFrame, templates: DataFrame, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """For every row: ``doc_id``, its best ``license`` and ``containment``, and all ``matches``.

    ``templates`` has ``license, text``. Case and punctuation are ignored. ``matches`` lists each
    licence of which a template reaches ``min_containment``, by the shingles found less those
    missing, then by name. A whole licence thus comes before a notice within it, and before the
    licences with nearly its wording, which are listed too.

    If a name ends in a version, as ``GPL-3.0`` does, and its template states that, the text must
    state it too. If the best match fails in this alone, it is named like
    ``LicenseRef-GPL-unknown-version``; other such matches are left out.

    Without a match, as for a null or empty text, the list is empty and the other two are null.
    Each row is judged by its own whole text, whatever its id, and other columns are ignored. An
    empty table gives no rows. Templates without a name or with fewer than two words match nothing.
    """
    matches = _match_templates(documents, templates, min_containment)
    best = try_element_at("matches", lit(1))
    return attach(
        documents.select("doc_id", *row_keys()), matches, ROW_KEY_COLUMNS
    ).select(
        "doc_id",
        best["license"].alias("license"),
        best["containment"].alias("containment"),
        coalesce("matches", array()).alias("matches"),
    )
