"""Corpus-wide exact and fuzzy line deduplication, using only DataFrame operations.

Each line is normalized to lowercase words and fingerprinted with SimHash over its distinct words. Two lines are
candidates if their fingerprints are within a Hamming radius; pigeonhole blocking finds all such pairs. Changing one
word often moves a fingerprint beyond that radius, so lines are also candidates if they collide in a MinHash band of
their character shingles. A candidate pair becomes an edge if its normalized texts pass an edit-similarity check. The
first occurrence in each connected component is kept.

A cluster of thousands of variants has millions of edges, nearly all redundant. A few likely pairs per line are
therefore verified first, followed by only the candidates that would merge two components. The result is identical to
verifying every candidate. Dissimilar lines that share a band, such as those containing a common passage, still need an
all-pairs comparison. That work is quadratic, so it is partitioned into tiles of bounded size.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    explode,
    expr,
    lag,
    length,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from riskweave.llm.components import connected_components, relabel_components
from riskweave.llm.frames import (
    document_key,
    with_document_key,
    once,
    normalized_words,
    store,
    sanitized_text,
)
from riskweave.llm.hamming import (
    assign_bounded_buckets,
    pigeonhole_masks,
    signed,
    simhash_sql,
)
from riskweave.session import get_shuffle_parallelism, temporary_settings

# Levenshtein band width -> edit budget above which that band is tried first, since cost grows with band width.
_EDIT_BANDS = {16: 64, 256: 1024}
# Lines with shingle Jaccard similarity j share a band with probability about 1 - (1 - j ** rows) ** bands.
_SHINGLE_CHARS = 6
_MINHASH_BANDS = 18
_MINHASH_ROWS = 5
# An aggregate update costs several times more than a comparison, so each row pre-aggregates this many shingles.
_SHINGLES_PER_ROW = 24
# The q-gram size for the edit distance lower bound, and the edit budget above which that bound is worth computing.
_GRAM_CHARS, _GRAM_BUDGET = 3, 1024
# Gaps between aligned words use the exact edit distance up to this length. Longer gaps count as fully rewritten.
_MAX_GAP_CHARS = 128
# The edit budget above which texts are also aligned block by block, and the block size in characters.
_BLOCK_BUDGET, _BLOCK_CHARS = 400, 256
# Approximate number of lines on each side of a comparison tile.
_TILE_LINES = 64


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the position (``place``), ``words`` and hash (``line``) of each line that contains words."""
    lines = docs.select(document_key(), sanitized_text())
    lines = lines.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    words = once(normalized_words(col("text"))).alias("words")
    lines = lines.select(struct("document", "line_no").alias("place"), words)
    return lines.where("size(words) > 0").withColumn("line", xxhash64("words"))


def line_fingerprints(docs: DataFrame) -> DataFrame:
    """Compute the SimHash of each line that contains words.

    Returns ``place`` (document key and line number), ``line`` (hash of the words), ``fingerprint`` and ``text``.
    """
    word_hashes = "array_distinct(transform(words, word -> xxhash64(word))) votes"
    lines = _explode_lines(docs).selectExpr(
        "place", "line", word_hashes, "concat_ws(' ', words) text"
    )
    return lines.select(
        "place", "line", expr(simhash_sql("votes")).alias("fingerprint"), "text"
    )


def compute_band_keys(lines: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with the LSH ``buckets`` of its normalized ``text``, one per MinHash band."""
    # Duplicates are dropped on both sides of the only shuffle, which also distributes the lines before shingling.
    texts = lines.select("line", "text").dropDuplicates(["line"])
    # Fixed-width code units can be sliced in constant time, whereas UTF-8 must be scanned from the start.
    padding = lit(" " * (_SHINGLE_CHARS - 1))
    code_units = encode(concat(padding, "text", padding), "UTF-16BE")
    shingle_bytes = 2 * _SHINGLE_CHARS
    # Spark skips null checks on non-nullable values.
    chunks = texts.select("line", coalesce(code_units, lit(b"")).alias("units"))
    last_start = f"length(units) - {shingle_bytes - 1}"
    offsets = range(_SHINGLES_PER_ROW)
    chunks = chunks.withColumn(
        "start", expr(f"explode(sequence(1, {last_start}, {2 * len(offsets)}))")
    )
    hash_exprs = [
        f"xxhash64(substring(units, least(start + {2 * n}, {last_start}), {shingle_bytes})) shingle_{n}"
        for n in offsets
    ]
    rng = random.Random(0)
    masks = [signed(rng.getrandbits(64)) for _ in range(_MINHASH_BANDS * _MINHASH_ROWS)]
    band_masks = [
        (band, *masks[band::_MINHASH_BANDS]) for band in range(_MINHASH_BANDS)
    ]
    structs = [
        f"struct({', '.join(f'{value}L' for value in band)})" for band in band_masks
    ]
    mask_cols = [f"mask_{row}" for row in range(_MINHASH_ROWS)]
    # A short generated loop over the bands runs faster than one long method for all masks.
    bands = expr(f"inline(array({', '.join(structs)}))").alias("band", *mask_cols)
    min_hashes = [
        expr(f"min(least({', '.join(f'shingle_{n} ^ {mask}' for n in offsets)}))")
        for mask in mask_cols
    ]
    banded = chunks.selectExpr("line", *hash_exprs).select("*", bands)
    buckets = banded.groupBy("line", "band").agg(xxhash64(*min_hashes).alias("bucket"))
    band_keys = [
        expr(f"max(bucket) filter (where band = {band})")
        for band in range(_MINHASH_BANDS)
    ]
    return buckets.groupBy("line").agg(array(*band_keys).alias("buckets"))


def _find_band_collisions(lines: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``line`` for every MinHash bucket that contains more than one line."""
    entries = (
        store(compute_band_keys(lines))
        .select(explode("buckets").alias("bucket"), "line")
        .repartition("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(count("line").alias("size")).where("size > 1")
    )
    return entries.join(shared_buckets.hint("shuffle_hash"), "bucket").drop("size")


def _edit_budget_sql(length_a: str, length_b: str, min_similarity: float) -> str:
    """Build SQL for the maximum edit distance allowed between similar texts of the given lengths."""
    return f"int({1 - min_similarity!r}d * greatest({length_a}, {length_b}) + 1e-9d)"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let binding that evaluates ``value`` once and exposes it to ``body`` as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def edit_lower_bound_sql(text_a: str, text_b: str) -> str:
    """Build SQL for a Levenshtein distance lower bound: each edit adds at most q unmatched q-grams per text."""

    def qgrams_sql(text: str, side: int) -> str:
        gram = f"shiftleft(xxhash64(substring(units, 4 * n + 1, {4 * _GRAM_CHARS})), 1) | {side}"
        return _let_sql(
            "units",
            f"encode({text}, 'UTF-32')",
            f"transform(sequence(0, length({text})), n -> {gram})",
        )

    # Sorting makes equal q-grams adjacent, and the lowest bit identifies the source text.
    merged = f"sort_array(concat({qgrams_sql(text_a, 0)}, {qgrams_sql(text_b, 1)}))"
    is_same_gram = "shiftright(it, 1) = seen.gram"
    delta = "2 * (it & 1) - 1"
    balance = f"if({is_same_gram}, seen.balance, 0) + {delta}"
    unmatched = f"seen.unmatched + if({is_same_gram}, 0, abs(seen.balance))"
    merge_fn = f"(seen, it) -> struct(shiftright(it, 1) gram, {balance} balance, {unmatched} unmatched)"
    finish_fn = f"seen -> (seen.unmatched + abs(seen.balance)) div {2 * _GRAM_CHARS}"
    return f"aggregate({merged}, struct(0L gram, 0L balance, 0L unmatched), {merge_fn}, {finish_fn})"


def edit_upper_bound_sql(text_a: str, text_b: str) -> str:
    """Build SQL for a Levenshtein distance upper bound on normalized texts, using a greedy word alignment.

    Both texts are scanned in lockstep. After a mismatch, they resynchronize at the next nearby word bigram they share.
    """

    def cost_with_gap_sql(end_a: str, end_b: str) -> str:
        gap_a = f"concat_ws(' ', transform(sequence(done.a, {end_a}), k -> words_a[k]))"
        gap_b = f"concat_ws(' ', transform(sequence(done.b, {end_b}), k -> words_b[k]))"
        max_length = "greatest(length(gap.a), length(gap.b))"
        cost = f"if({max_length} <= {_MAX_GAP_CHARS}, levenshtein(gap.a, gap.b), {max_length})"
        return f"done.edits + {_let_sql('gap', f'struct({gap_a} a, {gap_b} b)', cost)}"

    def state_sql(pos_a: str, pos_b: str, edits: str) -> str:
        return f"named_struct('a', {pos_a}, 'b', {pos_b}, 'edits', {edits})"

    bigram_matches = (
        "words_a[n] = get(words_b, m) and words_a[n + 1] = get(words_b, m + 1)"
    )
    match_pos = f"get(filter(sequence(done.b, done.b + 2 * (n - done.a) + 4), m -> {bigram_matches}), 0)"
    resynced = _let_sql(
        "met",
        match_pos,
        f"if(met is null, done, {state_sql('n + 1', 'met + 1', cost_with_gap_sql('n', 'met'))})",
    )
    in_sync = "n = done.a and words_a[n] = words_b[done.b]"
    gap_too_long = "n - done.a > 12 + size(words_a) div 16"
    advanced = state_sql("n + 1", "done.b + 1", "done.edits")
    merge_fn = f"(done, n) -> case when {in_sync} then {advanced} when {gap_too_long} then done else {resynced} end"
    finish_fn = f"done -> {cost_with_gap_sql('size(words_a) - 1', 'size(words_b) - 1')}"
    total_cost = f"aggregate(sequence(0, size(words_a) - 2), {state_sql('0', '0', '0')}, {merge_fn}, {finish_fn})"
    # Append an empty sentinel word to both texts to close the final gap.
    total_cost = _let_sql("words_b", f"split(concat({text_b}, ' '), ' ')", total_cost)
    return _let_sql("words_a", f"split(concat({text_a}, ' '), ' ')", total_cost)


def splice_upper_bound_sql(text_a: str, text_b: str) -> str:
    """Build SQL for a Levenshtein distance upper bound that handles one long insertion, even among repeated words.

    Blocks of the shorter text are compared with blocks of the longer one, aligned to its start before the lowest-cost
    insertion point and to its end after that point.
    """

    def block_cost_sql(offset: str) -> str:
        blocks = f"substring(pair.shorter, n, {_BLOCK_CHARS}), substring(pair.longer, n + {offset}, {_BLOCK_CHARS})"
        return f"levenshtein({blocks})"

    def pair_sql(shorter: str, longer: str) -> str:
        return f"struct({shorter} shorter, {longer} longer, length({longer}) - length({shorter}) extra)"

    state = f"named_struct('head', head, 'best', least(head, done.best + {block_cost_sql('pair.extra')}))"
    merge_fn = (
        f"(done, n) -> {_let_sql('head', 'done.head + ' + block_cost_sql('0'), state)}"
    )
    starts = f"sequence(1, length(pair.shorter) + 1, {_BLOCK_CHARS})"
    total_cost = f"aggregate({starts}, struct(0 head, 0 best), {merge_fn}, done -> done.best + pair.extra)"
    pair = f"if(length({text_a}) <= length({text_b}), {pair_sql(text_a, text_b)}, {pair_sql(text_b, text_a)})"
    return _let_sql("pair", pair, total_cost)


def _within_edit_budget(budget: str) -> Column:
    """Check that ``text_a`` and ``text_b`` are within the edit budget, trying exact bounds before the full search."""

    def within_distance_sql(max_edits: int | str) -> str:
        return f"levenshtein(text_a, text_b, {max_edits}) >= 0"

    alignment_check = f"{edit_upper_bound_sql('text_a', 'text_b')} <= {budget}"
    splice_check = f"({budget} > {_BLOCK_BUDGET} and {splice_upper_bound_sql('text_a', 'text_b')} <= {budget})"
    band_checks = [
        f"({budget} > {min_budget} and {within_distance_sql(band)})"
        for band, min_budget in _EDIT_BANDS.items()
    ]
    qgram_check = f"({budget} <= {_GRAM_BUDGET} or {edit_lower_bound_sql('text_a', 'text_b')} <= {budget})"
    return expr(
        " or ".join(
            [
                alignment_check,
                splice_check,
                *band_checks,
                f"({qgram_check} and {within_distance_sql(budget)})",
            ]
        )
    )


def _select_pair_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select the given columns with the suffix ``_<side>``."""
    return df.select(*(col(name).alias(f"{name}_{side}") for name in columns))


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep the pairs whose ``line_a`` and ``line_b`` meet the edit-similarity threshold."""
    budget = _edit_budget_sql("length_a", "length_b", min_similarity)
    pairs = pairs.join(_select_pair_side(lines, "b", "line", "length"), "line_b")
    pairs = pairs.join(
        _select_pair_side(lines, "a", "line", "length", "text"), "line_a"
    )
    pairs = pairs.where(f"abs(length_a - length_b) <= {budget}")
    # Verifying a pair costs far more than shuffling it, so fix the partition count to prevent AQE coalescing.
    repartitioned = pairs.repartition(
        get_shuffle_parallelism(lines.sparkSession), "line_b"
    )
    return repartitioned.join(
        _select_pair_side(lines, "b", "line", "text").hint("merge"), "line_b"
    ).where(_within_edit_budget(budget))


def _within_hamming_radius(radius: int) -> Column:
    return expr(f"bit_count(fingerprint ^ other) <= {radius}")


def _find_neighbor_buckets(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return ``bucket`` and ``fingerprint`` for fingerprints with a neighbor within ``radius`` in the same bucket."""
    masks = pigeonhole_masks(radius, fingerprints.count())
    entries = assign_bounded_buckets(fingerprints, masks, radius, bucket_limit).select(
        "bucket", "fingerprint"
    )
    join_condition = expr(
        "bucket = other_bucket and fingerprint != other"
    ) & _within_hamming_radius(radius)
    return entries.join(
        entries.toDF("other_bucket", "other"), join_condition, "left_semi"
    )


def _initial_candidate_pairs(
    lines: DataFrame, simhash_buckets: DataFrame, radius: int
) -> DataFrame:
    """Generate a few likely candidate pairs per line.

    Each line is paired with its fingerprint's representative (the smallest line hash). Representatives are paired when
    their fingerprints are adjacent in a sorted bucket and within ``radius``.
    """
    representatives = store(
        lines.groupBy("fingerprint").agg(F.min("line").alias("line_a"))
    )
    same_fingerprint_pairs = lines.join(representatives, "fingerprint").select(
        "line_a", col("line").alias("line_b")
    )
    previous = lag("fingerprint").over(
        Window.partitionBy("bucket").orderBy("fingerprint")
    )
    adjacent = (
        simhash_buckets.select("fingerprint", previous.alias("other"))
        .where(_within_hamming_radius(radius))
        .distinct()
    )
    neighbor_pairs = adjacent.join(representatives, "fingerprint").join(
        representatives.toDF("other", "line_b"), "other"
    )
    return same_fingerprint_pairs.where("line_a != line_b").unionByName(
        neighbor_pairs.select("line_a", "line_b")
    )


def _cross_component_pairs(
    components: DataFrame, simhash_buckets: DataFrame, radius: int
) -> DataFrame:
    """Return all line pairs with fingerprints within ``radius`` that are in different components ``a`` and ``b``."""
    fingerprints = components.select("fingerprint", "component").distinct()
    # Also use each fingerprint as its own bucket key, so lines with equal fingerprints are paired.
    bucketed = fingerprints.join(simhash_buckets, "fingerprint").unionByName(
        fingerprints.withColumn("bucket", col("fingerprint"))
    )
    bucketed = bucketed.select("bucket", "fingerprint", col("component").alias("a"))
    join_condition = expr("bucket = other_bucket and a < b") & _within_hamming_radius(
        radius
    )
    fingerprint_pairs = bucketed.join(
        bucketed.toDF("other_bucket", "other", "b"), join_condition
    ).select("fingerprint", "a", "other", "b")
    pairs = fingerprint_pairs.distinct().join(
        components.toDF("line_a", "fingerprint", "a"), ["fingerprint", "a"]
    )
    return pairs.join(components.toDF("line_b", "other", "b"), ["other", "b"])


def _tile_multi_component_buckets(
    components: DataFrame, minhash_buckets: DataFrame
) -> DataFrame:
    """Return the lines in multi-component buckets, with each bucket's ``largest`` component and tile grid size.

    The grid is ``n_rows`` (covering lines outside the largest component) by ``n_columns`` (covering all lines).
    """
    bucketed = store(
        minhash_buckets.join(components, "line").select("bucket", "component", "line")
    )
    bucket_stats = (
        bucketed.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            ceil((F.sum("count") - F.max("count")) / _TILE_LINES).alias("n_rows"),
            ceil(F.sum("count") / _TILE_LINES).alias("n_columns"),
        )
    )
    return store(bucketed.join(store(bucket_stats.where("n_rows > 0")), "bucket"))


def find_cross_component_edges(
    components: DataFrame,
    minhash_buckets: DataFrame,
    lines: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return edges (``a``, ``b``) between different components that have similar lines in the same MinHash bucket.

    Lines are shuffled to their tiles and compared there, so dissimilar pairs are never materialized or shuffled.
    """
    bucketed = _tile_multi_component_buckets(components, minhash_buckets)
    texts = lines.join(
        bucketed.groupBy("line").agg(collect_list("bucket").alias("buckets")), "line"
    )
    bucketed = bucketed.join(texts, "line")

    def replicate_to_tiles(
        df: DataFrame, side: str, replicas_col: str, tile_expr: str
    ) -> DataFrame:
        tiled = df.withColumn("n", expr(f"explode(sequence(0L, {replicas_col} - 1))"))
        tiled = tiled.withColumn("tile", expr(tile_expr))
        suffixed = _select_pair_side(
            tiled,
            side,
            "bucket",
            "tile",
            "largest",
            "component",
            "buckets",
            "length",
            "text",
        )
        return suffixed.repartition(
            get_shuffle_parallelism(lines.sparkSession),
            f"bucket_{side}",
            f"tile_{side}",
        )

    left_df = replicate_to_tiles(
        bucketed.where("component != largest"),
        "a",
        "n_columns",
        "pmod(line, n_rows) * n_columns + n",
    )
    right_df = replicate_to_tiles(
        bucketed, "b", "n_rows", "n * n_columns + pmod(line, n_columns)"
    )
    budget = _edit_budget_sql("length_a", "length_b", min_similarity)
    is_cross_component = expr("component_a < component_b or component_b = largest_b")
    length_filter = expr(f"abs(length_a - length_b) <= {budget}")
    # Lines that share several buckets are compared only in the one with the smallest key.
    is_first_bucket = expr(
        "bucket_a = array_min(array_intersect(buckets_a, buckets_b))"
    )
    pairs = left_df.join(
        right_df.hint("merge"), expr("bucket_a = bucket_b and tile_a = tile_b")
    )
    return pairs.where(
        is_cross_component
        & length_filter
        & is_first_bucket
        & _within_edit_budget(budget)
    ).selectExpr("component_a a", "component_b b")


def _cluster_similar_lines(
    lines: DataFrame,
    simhash_buckets: DataFrame,
    minhash_buckets: DataFrame,
    radius: int,
    min_similarity: float,
) -> DataFrame:
    """Assign each line to a connected component of similar lines."""
    with_lengths = minhash_buckets.join(lines.select("line", "length"), "line")
    previous = lag("line").over(Window.partitionBy("bucket").orderBy("length", "line"))
    adjacent = with_lengths.select(
        previous.alias("line_a"), col("line").alias("line_b")
    ).where("line_a is not null")
    initial_edges = _verify_pairs(
        _initial_candidate_pairs(lines, simhash_buckets, radius)
        .unionByName(adjacent)
        .distinct(),
        lines,
        min_similarity,
    )
    singletons = lines.select("line", "fingerprint", col("line").alias("component"))
    components = store(
        relabel_components(
            singletons,
            connected_components(
                initial_edges.select("line_a", "line_b").toDF("a", "b")
            ),
        )
    )
    candidates = _cross_component_pairs(components, simhash_buckets, radius).select(
        "a", "b", "line_a", "line_b"
    )
    cross_edges = _verify_pairs(candidates, lines, min_similarity).select("a", "b")
    cross_edges = cross_edges.union(
        find_cross_component_edges(components, minhash_buckets, lines, min_similarity)
    )
    return relabel_components(
        components.select("line", "component"), connected_components(cross_edges)
    )


def find_duplicate_lines(
    docs: DataFrame,
    radius: int = 3,
    min_similarity: float = 0.8,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return the position of each duplicate line (``place``) and of the first occurrence in its cluster (``kept``).

    A position is a document key and a 0-based line number. Occurrences are ordered by ID (nulls first), then by line
    number. Edit similarity is one minus the Levenshtein distance divided by the longer length. ``bucket_limit`` bounds
    the work per fingerprint and does not affect the result. Similar lines within ``radius`` are always found. Beyond it
    recall is probabilistic, and is lowest for lines of one or two words and for edits spread over most words.
    """
    with temporary_settings(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        normalized = store(line_fingerprints(docs))
    occurrences = normalized.drop("text")
    flag_aggs = (count("*") > 1).alias("repeated"), (
        F.min("line") != F.max("line")
    ).alias("fuzzy")
    fingerprints = store(occurrences.groupBy("fingerprint").agg(*flag_aggs))
    simhash_buckets = store(_find_neighbor_buckets(fingerprints, radius, bucket_limit))
    minhash_buckets = store(_find_band_collisions(normalized))
    collisions = simhash_buckets.select("fingerprint").union(
        occurrences.join(minhash_buckets, "line", "left_semi").select("fingerprint")
    )
    flagged = (
        fingerprints.where("repeated")
        .drop("repeated")
        .union(collisions.select("fingerprint", lit(True)))
    )
    candidate_fingerprints = store(
        flagged.groupBy("fingerprint").agg(F.max("fuzzy").alias("fuzzy"))
    )
    candidate_occurrences = store(
        occurrences.join(candidate_fingerprints, "fingerprint")
    )

    lines = (
        normalized.drop("place")
        .join(candidate_fingerprints.where("fuzzy"), "fingerprint", "left_semi")
        .dropDuplicates(["line"])
    )
    lines = store(lines.withColumn("length", length("text")))
    components = _cluster_similar_lines(
        lines, simhash_buckets, minhash_buckets, radius, min_similarity
    )
    clustered = store(
        relabel_components(
            candidate_occurrences.select("place", col("line").alias("component")),
            components,
        )
    )
    first_occurrences = store(
        clustered.groupBy("component").agg(F.min("place").alias("kept"))
    )
    return (
        clustered.join(first_occurrences, "component")
        .where("place != kept")
        .select("place", "kept")
    )


def dedup_lines(
    docs: DataFrame, radius: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines``, returning a ``row`` struct and the ``removed`` line numbers.

    Lines without a letter or digit are always kept, and null and empty texts are unchanged. A text with every line
    removed becomes empty. Rows with the same ID and text count as one document: each is returned, with the same lines.
    """
    duplicate_positions = find_duplicate_lines(docs, radius, min_similarity).select(
        "place.*"
    )
    removals = store(
        duplicate_positions.groupBy("document").agg(
            sort_array(collect_set("line_no")).alias("removed")
        )
    )
    rows = with_document_key(docs).join(removals, "document", "left")
    rows = rows.withColumn(
        "lines", when(col("removed").isNotNull(), split("row.text", "\n"))
    )
    deduped_text = expr(
        "array_join(transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\n')"
    )
    rows = rows.withColumn(
        "text",
        once(when(col("removed").isNull(), col("row.text")).otherwise(deduped_text)),
    )
    removed = coalesce("removed", array())
    return rows.select(
        col("row").withField("text", col("text")).alias("row"), removed.alias("removed")
    )


def drop_duplicate_lines(
    docs: DataFrame, radius: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Apply ``dedup_lines`` and drop the documents it reduces to whitespace, preserving all input columns."""
    cleaned = dedup_lines(docs, radius, min_similarity)
    return cleaned.where((size("removed") == 0) | col("row.text").rlike(r"\S")).select(
        "row.*"
    )
