"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from riskweave.sources.tables import records_to_df

SYLLABLES = {
    "north": ["ka", "ri", "mo", "tu", "sen", "val", "pi", "lo", "nen", "ha"],
    "south": ["ez", "ción", "ado", "que", "ña", "os", "dre", "bu", "ar", "gí"],
    "east": ["жи", "ров", "на", "ст", "ко", "ел", "ды", "пу", "ая", "зе"],
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "fingerprint",
    "score",
    "words",
    "lines",
    "removed",
    "count",
    "held_back",
    "ids",
    "a.b",
)


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \x0b\x0c\r",
    "a",
    "A b",
    "123 456 !!!",
    "É é İ K ß ΟΔΟΣ é  x y",
    "😀 梦 \x00 ▁ <s> <|endoftext|> �",
    "  two  spaces \r\n and   more \n",
    "a b c a b c a b c\na b c a b c a b c\n#*$%&|<>",
    "x" * 20_000,
    " " * 3_000,
    "\n".join(generate_text(line, 40) for line in range(1000, 1500)),
    generate_text(999, 70_000),
]
# All edge-case texts, plus null ids, a duplicate row, and an id shared by two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 900),
    (None, generate_text(901, 60)),
    (None, None),
    *[(950, generate_text(902, 60))] * 2,
    (951, generate_text(903, 60)),
    (951, generate_text(904, 60)),
    (-5, generate_text(905, 60)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, language]) rows, with null metadata and a column for each conflicting name."""
    records = [
        dict(zip(("doc_id", "text", "lang"), row))
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, 7)
        for row in rows
    ]
    extra_cols_ddl = ", ".join(f"`{name}` int" for name in CONFLICTING_COLUMN_NAMES)
    return records_to_df(
        spark,
        records,
        f"doc_id long, text string, lang string, source string, n_chars long, {extra_cols_ddl}",
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def groups_of(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def majority(hashes: list[int]) -> int:
    """Compute the unsigned SimHash of 64-bit hashes by a per-bit majority vote."""
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()
