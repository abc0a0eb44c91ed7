"""Detect benchmark contamination in documents using only DataFrame operations.

Each benchmark item is assigned a window size based on its length. SimHash fingerprints are computed over sliding
windows of these sizes, with a stride of a few words for documents and one word for items, so a copied passage aligns
with some window regardless of its offset. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every pair of
windows within a Hamming radius, since at least one of their four 16-bit blocks differs in at most ``radius // 4``
bits. The passage around each match is then verified by its exact weighted containment of the item's shingles.

The corpus is scanned and joined against a broadcast index. Only the matching passages are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    map_from_entries,
    map_keys,
    map_values,
    min_by,
    pmod,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from riskweave.functions.wide import array_literal
from riskweave.llm.frames import (
    document_key,
    with_document_key,
    once,
    normalized_words,
    store,
    sanitized_text,
)
from riskweave.llm.hamming import PackedBitCounter

_WINDOW_STEP = 4
# Window sizes in words, all multiples of _WINDOW_STEP. Longer items are covered by several of the widest windows.
_WINDOW_WIDTHS = (4, 8, 16, 24, 32, 48, 64)
_BLOCKS, _BLOCK_BITS = 4, 16
_SHORT_WORD_BYTES = 4


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds and index size limit for contamination detection.

    ``min_similarity`` is the weighted fraction of an item's distinct shingles that a passage must contain. Shingles
    have the IDF weight ``ln(1 + items / items containing it)``, so text common to many items contributes little. Items
    shorter than one shingle are skipped. A line unique to one item is also searched on its own if it has at least
    ``min_line_words`` words, since questions and answers can leak separately. The same applies to an item's first and
    last lines combined, which is what remains of a quoted item after line deduplication. ``max_windows`` limits the
    size of the broadcast index; benchmarks with more windows are processed in multiple passes.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    min_line_words: int = 8
    max_windows: int = 50_000

    def __post_init__(self) -> None:
        if self.shingle_words <= _WINDOW_WIDTHS[0]:
            raise ValueError(f"Shingles must have more than {_WINDOW_WIDTHS[0]} words")


def _words_column(text: Column) -> Column:
    return once(normalized_words(text)).alias("words")


def _with_word_hashes(df: DataFrame) -> DataFrame:
    """Add one hash per word. Short words are hashed with the next word, or they would make all windows look similar."""
    hash_sql = f"if(octet_length(word) > {_SHORT_WORD_BYTES}, xxhash64(word), xxhash64(word, get(words, n + 1)))"
    return df.withColumn(
        "hashes", once(expr(f"transform(words, (word, n) -> {hash_sql})"))
    )


def _shingle_hashes(words_col: str, shingle_size: int) -> Column:
    starts = f"sequence(1, greatest(size({words_col}) - {shingle_size - 1}, 1))"
    return expr(
        f"array_distinct(transform({starts}, start -> xxhash64(slice({words_col}, start, {shingle_size}))))"
    )


def window_fingerprints(df: DataFrame, widths: Sequence[int], stride: int) -> DataFrame:
    """Add ``start``, ``width`` and ``fingerprint`` for each sliding window over ``hashes`` at the given stride.

    Bit counts accumulate four words at a time, so wider windows reuse the counts of narrower ones. Each step reads its
    words through a generator, so codegen emits a separate method for it that is small enough to be JIT-compiled.
    """
    counter = PackedBitCounter(8)
    lanes = range(8)
    input_cols = df.columns
    passthrough_cols = [*input_cols, "start"]
    starts = f"explode(sequence(0, greatest(size(hashes) - {min(widths)}, 0), {stride})) start"
    df = df.selectExpr("*", starts, *(f"{counter.empty} lane_{lane}" for lane in lanes))
    for width in range(_WINDOW_STEP, max(widths) + 1, _WINDOW_STEP):
        word_exprs = (
            f"coalesce(get(hashes, start + {width - _WINDOW_STEP + n}), 0L) word_{n}"
            for n in range(_WINDOW_STEP)
        )
        df = df.selectExpr("*", f"inline(array(struct({', '.join(word_exprs)})))")
        votes = [
            " + ".join(counter.vote(f"word_{n}", lane) for n in range(_WINDOW_STEP))
            for lane in lanes
        ]
        df = df.selectExpr(
            *passthrough_cols,
            *(f"lane_{lane} + {votes[lane]} lane_{lane}" for lane in lanes),
        )
        if width in widths:
            fingerprint_sql = " | ".join(
                counter.majority(f"lane_{lane}", lane, width) for lane in lanes
            )
            df = df.selectExpr("*", f"{fingerprint_sql} bits_{width}")
            passthrough_cols.append(f"bits_{width}")
    window_structs = ", ".join(
        f"struct({width} width, bits_{width} fingerprint)" for width in widths
    )
    return df.selectExpr(
        *input_cols, "start", f"inline(array({window_structs}))"
    ).where("start + width <= size(hashes)")


def _explode_block_keys() -> Column:
    """Emit one join key per fingerprint block, packing the window width, block index and block bits into a long."""
    keys = (
        f"shiftleft(bigint(width) * {_BLOCKS} + {block}, {_BLOCK_BITS})"
        f" | shiftrightunsigned(fingerprint, {block * _BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1}"
        for block in range(_BLOCKS)
    )
    return expr(f"explode(array({', '.join(keys)}))").alias("key")


def join_near_windows(
    windows: DataFrame, target_windows: DataFrame, radius: int
) -> DataFrame:
    """Join windows to target windows of equal width within the Hamming radius, with one row per matching block.

    ``target_windows`` is broadcast, so the caller must limit its size. Its fingerprint is returned as ``other``.
    """
    flip_masks = [
        mask
        for mask in range(1 << _BLOCK_BITS)
        if mask.bit_count() <= radius // _BLOCKS
    ]
    index = (
        target_windows.select("width", "fingerprint")
        .distinct()
        .select("fingerprint", _explode_block_keys())
    )
    index = index.withColumn("flip", explode(array_literal(flip_masks, "bigint")))
    index = index.selectExpr("key ^ flip key", "fingerprint other")
    probes = windows.select("*", _explode_block_keys())
    matches = probes.join(broadcast(index), "key").where(
        f"bit_count(fingerprint ^ other) <= {radius}"
    )
    return matches.drop("key").join(
        broadcast(target_windows.withColumnRenamed("fingerprint", "other")),
        ["width", "other"],
    )


def _build_search_targets(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Build targets from items and their long lines. ``target`` is the hash of ``words``; ``width`` is the window size."""
    items = benchmark.select("item_id", sanitized_text())
    full_items = items.select("item_id", _words_column(col("text")))
    line_array = split("text", "\n")
    first_and_last = when(
        size(line_array) > 2,
        concat_ws(" ", element_at(line_array, 1), element_at(line_array, -1)),
    )
    line_col = explode(array_append(line_array, first_and_last)).alias("line")
    lines = items.select("item_id", xxhash64("text").alias("item"), line_col)
    lines = lines.select("item_id", "item", _words_column(col("line"))).where(
        size("words") >= config.min_line_words
    )
    unique_lines = (
        lines.groupBy("words")
        .agg((F.min("item") == F.max("item")).alias("own"))
        .where("own")
    )
    targets = full_items.unionByName(
        lines.join(unique_lines, "words", "left_semi").drop("item")
    ).distinct()
    # The shortest verbatim run containing the required fraction of shingles must fit a window plus one word.
    overlap = config.shingle_words - 1
    min_run = f"int(ceil({config.min_similarity!r}d * (size(words) - {overlap}) - 1e-9d)) + {overlap}"
    targets = targets.where(size("words") > overlap).selectExpr(
        "*", "xxhash64(words) target", f"{min_run} run"
    )
    valid_widths = (
        f"filter(array{_WINDOW_WIDTHS}, width -> width + {_WINDOW_STEP} <= run)"
    )
    return targets.withColumn(
        "width", expr(f"coalesce(array_max({valid_widths}), {_WINDOW_WIDTHS[0]})")
    )


def _compute_shingle_weights(
    targets: DataFrame, num_items: int, shingle_words: int
) -> DataFrame:
    """Return a ``weights`` map from shingle hash to IDF weight for each target."""
    shingles = targets.select(
        "item_id",
        "target",
        explode(_shingle_hashes("words", shingle_words)).alias("shingle"),
    )
    idf = shingles.groupBy("shingle").agg(
        log1p(num_items / count_distinct(struct("item_id"))).alias("weight")
    )
    weights = map_from_entries(
        sort_array(collect_set(struct("shingle", "weight")))
    ).alias("weights")
    return shingles.join(idf, "shingle").groupBy("target").agg(weights)


def _split_windows(windows: DataFrame, max_windows: int) -> list[DataFrame]:
    """Hash-partition the target windows into chunks, each verified to have at most ``max_windows`` rows."""
    num_chunks = math.ceil(windows.count() / max_windows)
    while num_chunks > 1:
        chunk_id = pmod(xxhash64("target", "shift"), lit(num_chunks))
        if (
            windows.groupBy(chunk_id)
            .count()
            .where(col("count") > max_windows)
            .isEmpty()
        ):
            return [windows.where(chunk_id == i) for i in range(num_chunks)]
        num_chunks += 1 + num_chunks // 8
    return [windows]


def _aggregate_support(matches: DataFrame) -> DataFrame:
    """Sum ``support``, grouping by all other columns."""
    return matches.groupBy(*matches.drop("support").columns).agg(
        F.sum("support").alias("support")
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return verified matches with their ``document``, ``item_id``, ``start_word``, ``n_words`` and ``similarity``."""
    targets = store(_build_search_targets(benchmark, config))
    agg_exprs = (
        collect_set("width"),
        expr("min(run - width)"),
        count_distinct(struct("item_id")),
    )
    widths, max_stride, num_items = targets.agg(*agg_exprs).first()
    widths = sorted(widths) or _WINDOW_WIDTHS[:1]
    stride = min(max_stride or _WINDOW_STEP, _WINDOW_STEP)

    distinct_targets = targets.selectExpr(
        "target", "words", "width own_width"
    ).distinct()
    target_windows = window_fingerprints(
        _with_word_hashes(distinct_targets), widths, 1
    ).where("width = own_width")
    target_windows = store(
        target_windows.selectExpr(
            "target", "width", "fingerprint", "start shift", "size(words) n_words"
        )
    )
    doc_windows = window_fingerprints(
        _with_word_hashes(docs.select(document_key(), _words_column(sanitized_text()))),
        widths,
        stride,
    )

    # Extract a passage of the item's length, with a margin on each side to allow for inserted words.
    margin = f"int(ceil({1 - config.min_similarity!r}d * n_words))"
    passage_start = f"greatest(start - shift - {margin}, 0)"
    passage = f"slice(words, {passage_start} + 1, start - shift + n_words + {margin} - {passage_start}) passage"
    columns = "document", "target", "start - shift start_word", "n_words", passage
    support = f"{config.radius + 1} - bit_count(fingerprint ^ other) support"
    weights = store(_compute_shingle_weights(targets, num_items, config.shingle_words))
    # Materialize each pass before starting the next, so only one chunk of the index is in memory at a time.
    chunk_matches = [
        store(
            _aggregate_support(
                join_near_windows(doc_windows, chunk, config.radius).selectExpr(
                    *columns, support
                )
            )
        )
        for chunk in _split_windows(target_windows, config.max_windows)
    ]
    candidates = reduce(DataFrame.union, chunk_matches)

    weighted = candidates.join(weights, "target")
    shared_shingles = array_intersect(
        map_keys("weights"), _shingle_hashes("passage", config.shingle_words)
    )
    shared_weight = aggregate(
        shared_shingles, lit(0.0), lambda acc, shingle: acc + col("weights")[shingle]
    )
    similarity = F.round(
        shared_weight
        / aggregate(map_values("weights"), lit(0.0), lambda acc, x: acc + x),
        9,
    )
    verified = weighted.withColumn("similarity", once(similarity)).where(
        col("similarity") >= config.min_similarity
    )
    leaks = _aggregate_support(verified.drop("passage", "weights"))
    return leaks.join(targets.select("target", "item_id"), "target").drop("target")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the highest ``similarity`` (0 if clean) and ``leaks`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``leaks`` lists the best passage for each matched item,
    sorted by item, as ``item_id``, ``start_word``, ``n_words`` and ``similarity``. Ties are broken by length, then by
    alignment. Words are case-insensitive runs of letters and digits. Null and empty texts on either side never match.
    Duplicate documents each produce a row, while duplicate items are counted once.
    """
    passage = struct(
        "item_id",
        greatest("start_word", lit(0)).alias("start_word"),
        "n_words",
        "similarity",
    )
    sort_key = struct(
        -col("similarity"), -col("n_words"), -col("support"), "start_word"
    )
    best_matches = (
        _find_leaks(docs, benchmark, config)
        .groupBy("document", "item_id")
        .agg(min_by(passage, sort_key).alias("leak"))
    )
    leaks = store(
        best_matches.groupBy("document").agg(
            sort_array(collect_list("leak")).alias("leaks")
        )
    )
    joined = docs.select(document_key()).join(leaks, "document", "left")
    return joined.select(
        "document.doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags as contaminated, preserving all input columns."""
    contaminated_keys = store(
        _find_leaks(docs, benchmark, config).select("document").distinct()
    )
    return (
        with_document_key(docs)
        .join(contaminated_keys, "document", "left_anti")
        .select("row.*")
    )
