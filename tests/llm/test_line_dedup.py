"""Tests for fuzzy line deduplication against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import duckdb
import xxhash

from riskweave.llm.hamming import signed
from riskweave.llm.line_dedup import (
    find_cross_component_edges,
    compute_band_keys,
    dedup_lines,
    drop_duplicate_lines,
    find_duplicate_lines,
    edit_lower_bound_sql,
    line_fingerprints,
    edit_upper_bound_sql,
    splice_upper_bound_sql,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    hamming_distance,
    documents,
    edited,
    groups_of,
    generate_text,
)


def is_similar(a, b):
    a, b = (" ".join(re.findall(r"\w+", text.lower())) for text in (a, b))
    # DuckDB's levenshtein counts bytes, so map each character to a single byte.
    single_byte_map = {ord(char): code for code, char in enumerate(set(a + b), 1)}
    a, b = a.translate(single_byte_map), b.translate(single_byte_map)
    return 5 * duckdb.execute("SELECT levenshtein(?, ?)", [a, b]).fetchone()[0] <= max(
        len(a), len(b)
    )


def shuffle_words(text, seed):
    words = text.split()
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_duplicate_groups_match_brute_force(spark):
    base = generate_text(1, 60)
    # Reordering words leaves the fingerprint unchanged, so only the edit distance check distinguishes these lines.
    reordered = [shuffle_words(base, seed) for seed in range(3)]
    lines = [edited(line, seed) for line in (base, *reordered) for seed in range(14)]
    lines += [
        base,
        *reordered,
        f"extra {base}",
        base.partition(" ")[2],
        *(generate_text(seed, 30) for seed in range(2, 20)),
    ]
    random.Random(0).shuffle(lines)
    docs_df = documents(
        spark,
        [
            (doc_id, "\n".join(lines[4 * doc_id : 4 * doc_id + 4]))
            for doc_id in range(20)
        ],
    )

    def to_line_index(position):
        return 4 * position.document.doc_id + position.line_no

    fingerprints = {
        to_line_index(row.place): row.fingerprint
        for row in line_fingerprints(docs_df).collect()
    }
    candidates = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_similar(lines[a], lines[b])
    ]
    assert 20 < len(set(edges) & set(candidates)) < min(len(candidates), len(edges))
    expected = {
        line: min(group)
        for line, group in groups_of(fingerprints, edges).items()
        if line != min(group)
    }
    assert {
        to_line_index(row.place): to_line_index(row.kept)
        for row in find_duplicate_lines(docs_df, bucket_limit=8).collect()
    } == expected


def test_finds_near_duplicates_regardless_of_fingerprint_distance(spark):
    originals = [
        generate_text(seed, (8, 20, 60)[seed % 3], ("north", "east")[seed % 2])
        for seed in range(120)
    ]
    variants = [
        edited(line, seed, 1 + line.count(" ") // 25)
        for seed, line in enumerate(originals)
    ]
    expected_ids = {
        doc_id
        for doc_id, pair in enumerate(zip(originals, variants), len(originals))
        if is_similar(*pair)
    }
    duplicates = find_duplicate_lines(
        documents(spark, enumerate(originals + variants))
    ).collect()
    removed_ids = {row.place.document.doc_id for row in duplicates}
    assert (
        removed_ids <= expected_ids and len(removed_ids) >= 0.9 * len(expected_ids) > 80
    )


def test_keeps_first_occurrences_and_preserves_edge_case_rows(spark):
    footer = "Subscribe to our newsletter today"
    rows = [
        (2, f"second\n{footer.upper()}!\n---\n\nsecond"),
        (1, f"{footer}\n---\nfirst"),
        (3, f"  {footer}, "),
        (3, f"  {footer}, "),
    ]
    actual = dedup_lines(documents(spark, [*rows, *EDGE_CASE_ROWS])).collect()
    deduped_rows = [
        (2, "second\n---\n", (1, 4)),
        (*rows[1], ()),
        (3, "", (0,)),
        (3, "", (0,)),
    ]
    deduped_edge_case = (911, "a b c a b c a b c\n#*$%&|<>", (1,))
    expected = [
        *deduped_rows,
        deduped_edge_case,
        *((*row, ()) for row in EDGE_CASE_ROWS if row[0] != deduped_edge_case[0]),
    ]
    assert to_multiset(
        (row.doc_id, row.text, tuple(removed)) for row, removed in actual
    ) == to_multiset(expected)


def test_fingerprints_are_consistent_across_line_lengths(spark):
    line = shuffle_words(" ".join([generate_text(1, 100)] * 800), 0)
    docs_df = documents(
        spark,
        enumerate(
            [
                line,
                edited(line, 1),
                generate_text(1, 100),
                generate_text(2, 5000),
                generate_text(2, 5001),
            ]
        ),
    )
    original, variant, short, long, longer = (
        row.fingerprint for row in sorted(line_fingerprints(docs_df).collect())
    )
    assert (
        hamming_distance(original, variant) <= 3
        and hamming_distance(long, longer) <= 3
        and original == short
    )


def test_long_lines_with_same_vocabulary_are_duplicates_only_if_similar(spark):
    line = shuffle_words(" ".join([generate_text(1, 100)] * 50), 0)
    docs_df = documents(
        spark,
        enumerate(
            [
                line,
                f"{line} more",
                edited(f"{line} and more", 1, 50),
                shuffle_words(line, 1),
            ]
        ),
    )
    duplicates_df = find_duplicate_lines(docs_df).select(
        "place.document.doc_id", "kept.document.doc_id"
    )
    assert to_multiset(duplicates_df) == to_multiset([(1, 0), (2, 0)])


def test_edit_lower_bound_holds_and_prunes_unrelated_lines(spark):
    rng = random.Random(0)
    pairs = [
        tuple("".join(rng.choices("ab 梦𠀀", k=rng.randint(1, 12))) for _ in "ab")
        for _ in range(300)
    ]
    pairs += [
        (generate_text(seed, 40), edited(generate_text(seed, 40), seed, seed))
        for seed in range(20)
    ]
    pairs.append((generate_text(1, 400), generate_text(2, 400, "south")))
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    results = pairs_df.selectExpr(
        edit_lower_bound_sql("a", "b"), "levenshtein(a, b)"
    ).collect()
    assert all(bound <= distance for bound, distance in results)
    assert 5 * results[-1][0] > max(map(len, pairs[-1]))


def test_edit_upper_bound_holds_and_stays_tight_for_shifted_words(spark):
    rng = random.Random(0)
    vocabulary = ["a", "b", "ab", "梦", "𠀀a"]
    pairs = [
        tuple(" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in "ab")
        for _ in range(300)
    ]
    words = generate_text(1, 300).split()
    pairs.append(
        (
            " ".join(words),
            " ".join(
                ["one", "more", *words[:100], *words[103:200], "other", *words[201:]]
            ),
        )
    )
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    results = pairs_df.selectExpr(
        edit_upper_bound_sql("a", "b"), "levenshtein(a, b)"
    ).collect()
    assert all(bound >= distance for bound, distance in results)
    assert results[-1][0] <= 2 * results[-1][1]


def test_splice_upper_bound_holds_and_stays_tight_for_long_insertions(spark):
    rng = random.Random(0)
    lengths = [1, 2, 255, 256, 257, 511, 512, 700]
    pairs = [
        tuple("".join(rng.choices("ab 梦𠀀", k=length)) for length in (a, b))
        for a in lengths
        for b in lengths
    ]
    pairs += [
        (text, text[:offset] + insertion + text[offset:])
        for text, insertion in pairs
        for offset in (0, 256, 300, 700)
    ]
    # Synthetic case: two lines that repeat their first word a different number of times.
    repeated_prefix_pair = [
        "again " * count + generate_text(1, 600) for count in (300, 400)
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, repeated_prefix_pair, repeated_prefix_pair[::-1]], "a string, b string"
    )
    results = pairs_df.selectExpr(
        splice_upper_bound_sql("a", "b"), "levenshtein(a, b)"
    ).collect()
    assert all(bound >= distance for bound, distance in results)
    assert all(
        distance == 600 and bound <= distance + 256 for bound, distance in results[-2:]
    )


def test_band_keys_match_reference_minhash_at_every_length(spark):
    rng = random.Random(0)
    masks = [rng.getrandbits(64) for _ in range(90)]

    def compute_expected_keys(text):
        encoded = f"     {text}     ".encode("utf-16-be")
        shingles = [
            xxhash.xxh64_intdigest(encoded[start : start + 12], 42)
            for start in range(0, len(encoded) - 11, 2)
        ]
        bands = [42] * 18
        for i, mask in enumerate(masks):
            min_hash = min(signed(shingle ^ mask) for shingle in shingles)
            bands[i % 18] = xxhash.xxh64_intdigest(
                min_hash.to_bytes(8, "little", signed=True), bands[i % 18]
            )
        return [signed(band) for band in bands]

    texts = {
        length: "".join(rng.choices("abc 梦𠀀", k=length)) for length in range(1, 70)
    }
    lines_df = spark.createDataFrame([*texts.items()] * 2, "line long, text string")
    assert sorted(compute_band_keys(lines_df).collect()) == [
        (line, compute_expected_keys(text)) for line, text in texts.items()
    ]


def test_large_bucket_emits_each_cross_component_edge_once(spark):
    rng = random.Random(0)
    shared_prefix = "a passage that all of these lines have in common"
    texts = [
        f"{shared_prefix} {''.join(rng.choices('abcdefghijkl', k=rng.randint(14, 26)))}"
        for _ in range(300)
    ]
    rows = [
        (line, 150 if 100 < line < 200 else line, len(text), text)
        for line, text in enumerate(texts)
    ]
    lines_df = spark.createDataFrame(
        rows, "line long, component long, length int, text string"
    )
    members_df = lines_df.selectExpr("explode(array(line % 2, 2L)) bucket", "line")
    actual = find_cross_component_edges(
        lines_df.select("line", "component"),
        members_df,
        lines_df.drop("component"),
        0.8,
    ).collect()
    pairs_df = lines_df.selectExpr("component a", "text x").crossJoin(
        lines_df.selectExpr("component b", "text y")
    )
    expected = (
        pairs_df.where(
            "a < b and 5 * levenshtein(x, y) <= greatest(length(x), length(y))"
        )
        .select("a", "b")
        .collect()
    )
    assert (
        sorted(map(sorted, actual)) == sorted(map(list, expected))
        and 100 < len(expected) < 20_000
    )


def test_drops_emptied_documents_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(1, "same line"), (2, "Same line.\n "), (3, ""), (4, None)]
    )
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df) == to_multiset(docs_df.where("doc_id != 2"))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
