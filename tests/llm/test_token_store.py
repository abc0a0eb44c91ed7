"""Test reading token store files with both read_token_store and a standard Zstandard reader."""

import io
import random
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from riskweave.llm.frames import resolve_tokenizer_path
from riskweave.llm.queries import WORD_TOKENIZER_FILE
from riskweave.llm.token_store import TextEncoder, read_token_store, write_token_store
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

ROWS = [
    *((doc_id, generate_text(doc_id, 25)) for doc_id in range(400)),
    *EDGE_CASE_ROWS,
]


def encoded(rows, tokenizer_file=WORD_TOKENIZER_FILE, eos_id=2):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id))
        for doc_id, text in rows
    ]


def stored(spark, store_dir, predicate=None):
    return sorted(
        read_token_store(spark, str(store_dir), predicate).collect(),
        key=lambda row: row.start,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_store(
        documents(spark, ROWS),
        str(store_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
        5,
        dictionary_bytes=8000,
    )
    return store_dir


def test_token_ids_round_trip_in_order_with_offsets(spark, folder):
    rows = stored(spark, folder)
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in rows) == to_multiset(
        encoded(ROWS)
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    )


def test_shards_are_standard_zstandard_streams(spark, folder):
    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zdict").read_bytes()
    )
    shards = io.BytesIO(
        b"".join(path.read_bytes() for path in sorted(folder.glob("shards/*.zst")))
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(shards, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for row in stored(spark, folder) for token in row.ids
    ]


def test_documents_support_random_access_and_dictionary_improves_compression(
    spark, folder
):
    rows = stored(spark, folder, col("doc_id").isin(3, 4, 9, 399))
    assert [(row.doc_id, tuple(row.ids)) for row in rows] == encoded(
        ROWS[doc_id] for doc_id in (3, 4, 9, 399)
    )
    frames_without_dictionary = [
        zstandard.compress(np.array(row.ids, "<u2").tobytes()) for row in rows
    ]
    assert sum(row.n_bytes for row in rows) < 0.9 * sum(
        map(len, frames_without_dictionary)
    )


def test_uncached_words_are_batched_and_encoded_correctly():
    # Synthetic edge-case words: some change length when normalised, and some produce no token IDs.
    parts = [
        "ka",
        "İ",
        "e\u0301",
        "\u0301",
        "ΟΣ",
        "梦",
        "😀",
        "'s",
        "12",
        "\u00a0",
        "\u2000",
        "\x00",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(3000)]
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(WORD_TOKENIZER_FILE)).read_text("utf-8"), 2
    )
    encoder.tokenizer, encoder.cache.capacity = Mock(wraps=encoder.tokenizer), 1200
    for _ in range(4):
        texts = [" ".join(rng.choices(words, k=5)) for _ in range(400)]
        [actual] = encoder(pa.array(texts))
        assert list(enumerate(map(tuple, actual.to_pylist()))) == encoded(
            enumerate(texts)
        )
    tokenizer_inputs = [
        call.args[0] for call in encoder.tokenizer.encode.call_args_list
    ]
    assert (
        0
        < sum(1 if isinstance(texts, str) else len(texts) for texts in tokenizer_inputs)
        < 10
    )


def test_write_rejects_existing_directory(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []),
            str(folder),
            resolve_tokenizer_path(WORD_TOKENIZER_FILE),
            2,
        )


def test_uint32_ids_round_trip_with_byte_bpe_and_corruption_is_detected(
    spark, tmp_path
):
    store_dir = tmp_path / "store"
    rows = EDGE_CASE_ROWS[:12]
    manifest = write_token_store(
        documents(spark, rows),
        str(store_dir),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        70_000,
        1,
    )
    # Simulate an orphaned partial shard from a failed task. The corruption below is also deliberate.
    (store_dir / "shards" / "0000000-lost.zst").write_bytes(b"half a file")
    assert manifest["id_type"] == "<u4"
    assert [
        (row.doc_id, tuple(row.ids)) for row in stored(spark, store_dir)
    ] == encoded(rows, "byte_bpe_50k.json", 70_000)

    shard_path = store_dir / "shards" / manifest["shards"][0]["shard"]
    shard_path.write_bytes(shard_path.read_bytes()[:-4] + b"oops")
    with pytest.raises(PythonException, match="checksum"):
        stored(spark, store_dir)
    (store_dir / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        stored(spark, store_dir)


def test_empty_input_writes_empty_store(spark, tmp_path):
    manifest = write_token_store(
        documents(spark, []),
        f"{tmp_path}/store",
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    assert (
        manifest["n_tokens"],
        manifest["shards"],
        stored(spark, tmp_path / "store"),
    ) == (0, [], [])
