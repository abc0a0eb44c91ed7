"""License notice detection with an exact set-similarity join, using only DataFrame operations.

Texts are split into overlapping blocks of words, so matching does not depend on line wrapping. A block matches a
template if it contains a given fraction of the template's distinct words. The join follows PPJoin (Xiao, Wang, Lin
and Yu, 2008): tokens are ordered by ascending corpus frequency, and length, prefix and positional filters prune pairs
that cannot reach the containment threshold before the overlap is computed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskweave.functions.wide import array_literal, string_literal_sql
from riskweave.llm.frames import document_key, once, store, sanitized_text
from riskweave.sources.tables import collect_bounded, records_to_df

# Matches anything except non-alphanumeric ASCII characters. Java's regex engine tests a list faster than ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice and its license label."""

    label: str
    text: str


# Phrases that identify a license by an exact word-for-word match anywhere in the text.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Sentences from the standard notices of common licenses.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    LicenseTemplate("apache", "Licensed under the Apache License"),
    LicenseTemplate("apache", "www.apache.org/licenses/LICENSE"),
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    LicenseTemplate("mpl", "terms of the Mozilla Public License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "Licensed under CC BY"),
    LicenseTemplate("cc-by", "Creative Commons Attribution License"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    LicenseTemplate("cc-by-nd", "Licensed under CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def split_words(text: str) -> list[str]:
    """Tokenize a phrase or template into lowercase runs of digits, letters and non-ASCII characters."""
    return re.findall(_WORD_PATTERN, text.lower())


def block_stride(templates: Sequence[LicenseTemplate]) -> int:
    """Return the stride in words. Blocks are two strides long, so the longest template always fits in one block."""
    return (
        max((len(split_words(template.text)) for template in templates), default=0) or 1
    )


def _token_ids(vocabulary: list[str]) -> Column:
    """Encode each word of the text as its 1-based vocabulary index, or 0 if it is out of vocabulary."""
    vocabulary_array = array_literal(vocabulary, "string")
    return transform(
        regexp_extract_all(lower(sanitized_text()), lit(_WORD_PATTERN), 0),
        lambda word: when(
            word.isin(vocabulary), array_position(vocabulary_array, word).cast("int")
        ).otherwise(0),
    )


def _rank_tokens_by_frequency(tokens_df: DataFrame, vocabulary_size: int) -> list[int]:
    """Return each token's 1-based rank by ascending corpus frequency, indexed by token ID."""
    counts_df = (
        tokens_df.select(explode(array_remove("tokens", 0))).groupBy("col").count()
    )
    counts = dict(collect_bounded(counts_df, vocabulary_size))
    sorted_tokens = sorted(
        range(1, vocabulary_size + 1), key=lambda token: counts.get(token, 0)
    )
    ranks = {token: rank for rank, token in enumerate([0, *sorted_tokens])}
    return [ranks[token] for token in range(vocabulary_size + 1)]


def _find_matching_blocks(
    tokens_df: DataFrame,
    word_to_id: Mapping[str, int],
    templates: Sequence[LicenseTemplate],
    min_containment: float,
) -> DataFrame:
    """Return ``document``, ``block_start``, ``template`` (its index) and ``containment`` for every match."""
    ranks = _rank_tokens_by_frequency(tokens_df, len(word_to_id))
    template_sets = [
        sorted({ranks[word_to_id[word]] for word in split_words(template.text)})
        for template in templates
    ]
    min_overlaps = [
        max(math.ceil(min_containment * len(token_ranks) - 1e-9), 1)
        for token_ranks in template_sets
    ]
    prefixes = [
        {
            "token": token,
            "template": template_id,
            "wanted": token_ranks,
            "need": min_overlap,
            "template_rest": len(token_ranks) - pos,
        }
        for template_id, (token_ranks, min_overlap) in enumerate(
            zip(template_sets, min_overlaps)
        )
        for pos, token in enumerate(token_ranks[: len(token_ranks) - min_overlap + 1])
    ]
    schema = "token int, template int, wanted array<int>, need int, template_rest int"
    prefix_index = broadcast(records_to_df(tokens_df.sparkSession, prefixes, schema))
    prefix_token_ids = sorted({ranks.index(prefix["token"]) for prefix in prefixes})

    stride = block_stride(templates)
    min_set_size = min(min_overlaps, default=1)
    starts = expr(
        f"explode(sequence(0, greatest(size(tokens) - {stride + 1}, 0), {stride}))"
    ).alias("block_start")
    block_tokens = array_distinct(
        array_remove(F.slice("tokens", col("block_start") + 1, 2 * stride), 0)
    )
    # Skip texts with no prefix token, since none of their blocks can pass the prefix filter.
    candidate_docs = tokens_df.where(
        arrays_overlap("tokens", array_literal(prefix_token_ids, "int"))
    )
    blocks = candidate_docs.select("*", starts).select(
        "document", "block_start", once(block_tokens).alias("present")
    )
    block_ranks = sort_array(
        transform("present", lambda token: get(array_literal(ranks, "int"), token))
    )
    blocks = blocks.where(size("present") >= min_set_size).select(
        "document", "block_start", block_ranks.alias("held")
    )
    probes = blocks.selectExpr(
        "*",
        f"posexplode(slice(held, 1, size(held) - {min_set_size - 1})) as (place, token)",
    )

    length_filter = size("held") >= col("need")
    # At a pair's first common token, the overlap cannot exceed the remaining size of either set.
    positional_filter = least(size("held") - col("place"), "template_rest") >= col(
        "need"
    )
    candidates = probes.join(prefix_index, "token").where(
        length_filter & positional_filter
    )
    overlap = array_intersect("held", "wanted")
    verified = candidates.where(
        (size(overlap) >= col("need")) & (array_min(overlap) == col("token"))
    )
    containment = (size(overlap) / size("wanted")).alias("containment")
    return verified.select("document", "block_start", "template", containment)


def _phrase_matches(
    word_to_id: Mapping[str, int], phrases: Mapping[str, str]
) -> Column:
    """Return an array with the ``start`` and ``label`` of every exact phrase match."""
    match_exprs = ["cast(array() as array<struct<start: long, label: string>>)"]
    for phrase, label in phrases.items():
        phrase_ids = [word_to_id[word] for word in split_words(phrase)]
        is_match = f"slice(tokens, start + 1, {len(phrase_ids)}) = array({', '.join(map(str, phrase_ids))})"
        starts = f"filter(sequence(0, size(tokens) - 1), start -> tokens[start] = {phrase_ids[0]} and {is_match})"
        matches = f"transform({starts}, start -> named_struct('start', bigint(start), 'label', {string_literal_sql(label)}))"
        has_all_tokens = " and ".join(
            f"array_contains(tokens, {token})" for token in phrase_ids
        )
        match_exprs.append(f"if({has_all_tokens}, {matches}, array())")
    return expr(f"concat({', '.join(match_exprs)})").alias("places")


def _template_labels(
    matched_ids: Column, templates: Sequence[LicenseTemplate]
) -> Column:
    """Return the labels of the matched templates, except those whose words are a proper subset of another match."""
    word_sets = [set(split_words(template.text)) for template in templates]
    supersets = array_literal(
        (
            [i for i, other in enumerate(word_sets) if words < other]
            for words in word_sets
        ),
        "array<int>",
    )
    labels = array_literal((template.label for template in templates), "string")
    maximal_ids = F.filter(
        matched_ids,
        lambda template_id: ~arrays_overlap(get(supersets, template_id), matched_ids),
    )
    return transform(maximal_ids, lambda template_id: get(labels, template_id))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = 0.85,
) -> DataFrame:
    """Detect the licenses named or quoted in each row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize the exact phrase matches, using 0-based word
    offsets. ``matches`` lists every block that matches a template, as ``block_start``, ``template`` (its index) and
    ``containment``. ``labels`` is the union of the phrase and template labels, excluding templates subsumed by another
    matching template, as CC BY is by CC BY-NC. ``score`` is 1 if a phrase matches, otherwise the highest containment,
    or 0 if nothing matches.

    Null text is treated as empty and has no words, labels or offsets. Duplicate rows are preserved.
    """
    vocabulary = sorted(
        {
            word
            for text in (*phrases, *(template.text for template in templates))
            for word in split_words(text)
        }
    )
    word_to_id = {word: token_id for token_id, word in enumerate(vocabulary, 1)}
    tokens_df = store(
        docs.select(document_key(), _token_ids(vocabulary).alias("tokens"))
    )

    match = struct("block_start", "template", "containment")
    blocks = _find_matching_blocks(tokens_df, word_to_id, templates, min_containment)
    template_matches = blocks.groupBy("document").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    phrase_matches = tokens_df.select(
        "document",
        size("tokens").alias("n_words"),
        _phrase_matches(word_to_id, phrases),
    )
    rows = phrase_matches.join(template_matches, "document", "left").withColumn(
        "matches", coalesce("matches", array())
    )

    labels = _template_labels(array_distinct("matches.template"), templates)
    best_score = when(size("places") > 0, 1.0).otherwise(
        array_max("matches.containment")
    )
    return rows.select(
        "document.doc_id",
        col("n_words").cast("long"),
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        sort_array(array_distinct("places.label")).alias("base_labels"),
        sort_array(array_union("places.label", labels)).alias("labels"),
        coalesce(best_score, lit(0.0)).alias("score"),
        "matches",
    )
