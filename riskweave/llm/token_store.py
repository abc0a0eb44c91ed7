"""Sharded binary storage for token ids, with each document compressed separately using a shared Zstandard dictionary.

A store is a directory containing:

- ``dictionary.zdict``: trained on the serialised ids of a sample of the documents.
- ``shards/*.zst``: a skippable frame with the dictionary's SHA-256, then one frame of little-endian ids per document.
  Documents are sorted by id within and across shards. Any Zstandard reader can decompress them given the dictionary.
- ``index``: a Parquet table of each document's shard, byte offset, size and token offset, for single-seek reads.
- ``manifest.json``: the id dtype, the dictionary and tokenizer hashes, and each shard's starting token offset. It is
  written last, so a store without it is incomplete.

Each task attempt writes a uniquely named file, and the index references only the attempt that Spark commits.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from tokenizers import Encoding, Tokenizer

from riskweave.llm.arrays import (
    TextLayout,
    WordCache,
    iter_batch_slices,
    sizes_to_offsets,
    to_list_array,
    map_texts,
    iter_text_slices,
)
from riskweave.llm.frames import document_id, sanitized_text
from riskweave.session import get_shuffle_parallelism
from riskweave.sources.storage import exists, qualify_path, read_json, write_json
from riskweave.sources.tables import collect_bounded, records_to_df

_INDEX_SCHEMA = "doc_id long, shard string, offset long, n_bytes long, token_offset long, n_tokens long"
# The magic number of a Zstandard skippable frame, and the size of the digest that follows it.
_SHARD_HEADER = struct.pack("<II", 0x184D2A50, 32)
_MAX_SAMPLE_TOKENS = 2048
_WORD_BATCH_SIZE = 500
_PROBE_TEXT = " It's  a\ttest,\n\nof 12 e\u0301 \u0301WORDS ΟΔΟΣ .\r\n"


class TextEncoder:
    """Wrapper around a Hugging Face tokenizer for use inside a Spark task.

    If the tokenizer treats whitespace purely as a word separator, each distinct word is encoded once and cached.
    Otherwise each text is encoded in full.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        # Disable tokenizer threads because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        per_word_ids = [self._encode(word).ids for word in _PROBE_TEXT.split()]
        matches_full_text = list(chain(*per_word_ids)) == self._encode(_PROBE_TEXT).ids
        matches_batched = (
            self._encode_words(pa.array(_PROBE_TEXT.split())).to_pylist()
            == per_word_ids
        )
        self.cache = (
            WordCache(self._encode_words)
            if matches_full_text and matches_batched
            else None
        )

    def _encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in joined batches to amortise per-call overhead, mapping ids back to words by offset."""
        word_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        words = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        sizes = []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            encoding = self._encode(" ".join(batch))
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            space_offsets = (
                word_offsets[start + 1 : start + len(batch)] - word_offsets[start] - 1
            )
            ids.append(np.array(encoding.ids, np.int32))
            sizes.append(
                np.bincount(
                    np.searchsorted(space_offsets, token_starts, "right"),
                    minlength=len(batch),
                )
            )
        return to_list_array(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))
        )

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return a single column with each text's token ids, followed by the EOS id."""
        if self.cache is None:
            ids = ([*self._encode(text).ids, self.end_id] for text in texts.to_pylist())
            return [pa.array(ids, pa.list_(pa.int32()))]
        layout = TextLayout(texts)
        return [self.cache.encode(layout.words, layout.text_words, self.end_id)]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-qualified URI."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _to_zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _sample_token_ids(
    texts: DataFrame, definition: str, end_id: int, max_documents: int
) -> list[np.ndarray]:
    """Sample up to ``max_documents`` documents by hash and return up to ``_MAX_SAMPLE_TOKENS`` ids from each."""
    sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 53)) / (1 << 53)
    sampled_df = (
        texts.select(sample_key.alias("draw"), "text")
        .where(col("draw") * texts.count() < max_documents)
        .distinct()
    )
    encoded_df = map_texts(
        sampled_df, lambda: TextEncoder(definition, end_id), "ids array<int>"
    )
    truncated_df = encoded_df.select(
        "draw", F.slice("ids", 1, _MAX_SAMPLE_TOKENS).alias("ids")
    )
    return (
        truncated_df.orderBy("draw")
        .limit(max_documents)
        .toArrow()["ids"]
        .to_numpy()
        .tolist()
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    store_dir: str,
    encoder: TextEncoder,
    id_type: str,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as one shard and yield its index rows."""
    compressor = zstandard.ZstdCompressor(
        level, _to_zstd_dictionary(dictionary), write_checksum=True, write_dict_id=False
    )
    shard_name = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.zst"
    with _open_output_stream(f"{store_dir}/shards/{shard_name}") as shard:
        bytes_written, tokens_written = (
            shard.write(_SHARD_HEADER + hashlib.sha256(dictionary).digest()),
            0,
        )
        for other_columns, texts in iter_text_slices(batches):
            [ids] = encoder(texts)
            token_offsets = ids.offsets.to_numpy().astype(np.int64)
            frames = [
                compressor.compress(doc_tokens)
                for doc_tokens in np.split(
                    ids.values.to_numpy().astype(id_type), token_offsets[1:-1]
                )
            ]
            frame_offsets = sizes_to_offsets([len(frame) for frame in frames])
            location_columns = {
                "shard": [shard_name] * len(frames),
                "offset": bytes_written + frame_offsets[:-1],
                "n_bytes": np.diff(frame_offsets),
            }
            token_columns = {
                "token_offset": tokens_written + token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
            }
            bytes_written, tokens_written = (
                bytes_written + shard.write(b"".join(frames)),
                tokens_written + token_offsets[-1],
            )
            yield pa.record_batch(
                {"doc_id": other_columns["doc_id"], **location_columns, **token_columns}
            )


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    num_shards: int | None = None,
    max_sample_documents: int = 2000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
) -> dict:
    """Tokenize each text, append the EOS id ``end_id``, write a new token store and return its manifest.

    The dictionary is trained on at most ``max_sample_documents`` documents. ``num_shards`` defaults to the shuffle
    parallelism. Null text is treated as empty and stores only the EOS id. Rows are sorted by ``doc_id``, nulls first,
    with ties broken by a hash of the text, and are not deduplicated. Empty input produces a store with no shards.
    Raises ``FileExistsError`` if ``store_dir`` already exists.
    """
    spark = docs.sparkSession
    store_dir = qualify_path(spark, store_dir)
    if exists(spark, store_dir):
        raise FileExistsError(
            f"{store_dir} exists, and a token store is never overwritten"
        )
    definition = Path(tokenizer_path).read_text("utf-8")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    texts = docs.select(document_id(), sanitized_text())
    num_shards = num_shards or get_shuffle_parallelism(spark)

    samples = [
        ids.astype(id_type).tobytes()
        for ids in _sample_token_ids(texts, definition, end_id, max_sample_documents)
    ]
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    with _open_output_stream(f"{store_dir}/dictionary.zdict") as file:
        file.write(dictionary)

    # Python workers retain broadcast values across tasks, so the encoder and its word cache are stored there for reuse.
    state_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            worker_state = state_broadcast.value
            worker_state["encoder"] = worker_state.get("encoder") or TextEncoder(
                worker_state["definition"], end_id
            )
            yield from _write_shard(
                chain([first_batch], batches),
                store_dir,
                worker_state["encoder"],
                id_type,
                dictionary,
                level,
            )

    sort_keys = col("doc_id"), xxhash64("text")
    sorted_df = texts.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{store_dir}/index"
    )

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")
    shard_totals = sorted(
        collect_bounded(
            index_df.groupBy("shard").agg(F.sum("n_tokens").alias("tokens")), num_shards
        )
    )
    shard_offsets = sizes_to_offsets([row.tokens for row in shard_totals]).tolist()
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "n_tokens": shard_offsets[-1],
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        "shards": [
            {"shard": row.shard, "first_token": start}
            for row, start in zip(shard_totals, shard_offsets)
        ],
    }
    write_json(spark, f"{store_dir}/manifest.json", manifest)
    return manifest


def _read_frames(store_dir: str, entries: list[dict], digest: bytes) -> Iterator[bytes]:
    """Yield the compressed frame for each index entry, coalescing contiguous frames in a shard into one read."""
    for shard_name, shard_entries in groupby(entries, lambda entry: entry["shard"]):
        offsets, sizes = np.array(
            [(entry["offset"], entry["n_bytes"]) for entry in shard_entries]
        ).T
        gaps = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
        with _open_input_file(f"{store_dir}/shards/{shard_name}") as shard:
            if shard.read(len(_SHARD_HEADER + digest)) != _SHARD_HEADER + digest:
                raise ValueError(
                    f"Shard {shard_name} was not written with this store's dictionary"
                )
            for run in np.split(np.arange(len(offsets)), gaps):
                frame_offsets = sizes_to_offsets(sizes[run])
                data = shard.read_at(frame_offsets[-1], offsets[run[0]])
                yield from (data[start:end] for start, end in pairwise(frame_offsets))


def _map_stored_documents(
    spark: SparkSession,
    store_dir: str,
    predicate: Column,
    column_ddl: str,
    compute_column: Callable[[list[np.ndarray]], pa.Array],
) -> DataFrame:
    """Return the index entries matching ``predicate``, plus a column computed from each document's token ids."""
    store_dir = qualify_path(spark, store_dir)
    manifest = read_json(spark, f"{store_dir}/manifest.json")
    with _open_input_file(f"{store_dir}/dictionary.zdict") as file:
        dictionary = file.read()
    digest = hashlib.sha256(dictionary).digest()
    id_type = manifest["id_type"]
    if digest.hex() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {store_dir} is not the one that the store was written with"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(_to_zstd_dictionary(dictionary))
        for batch in batches:
            for chunk in iter_batch_slices(batch, pc.multiply(batch["n_tokens"], 4)):
                frames = _read_frames(store_dir, chunk.to_pylist(), digest)
                ids = [
                    np.frombuffer(decompressor.decompress(frame), id_type)
                    for frame in frames
                ]
                yield chunk.select(metadata_columns).append_column(
                    column_ddl.split()[0], compute_column(ids)
                )

    index_df = (
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index").where(predicate)
    )
    # Safe to broadcast: there is one row per shard, regardless of the number of documents.
    shard_offsets_df = broadcast(
        records_to_df(spark, manifest["shards"], "shard string, first_token long")
    )
    entries_df = index_df.join(shard_offsets_df, "shard").withColumn(
        "start", col("first_token") + col("token_offset")
    )
    metadata_columns = ["doc_id", "start", "n_tokens", "n_bytes"]
    return entries_df.mapInArrow(
        read_partition,
        ", ".join([*(f"{name} long" for name in metadata_columns), column_ddl]),
    )


def read_token_store(
    spark: SparkSession, store_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``n_bytes`` (compressed size) and ``ids``.

    ``predicate`` filters on ``doc_id`` or ``n_tokens``. It is pushed down to the index, so only matching documents are
    read. A modified or corrupt dictionary or frame raises an error.
    """

    def build_ids_column(ids: list[np.ndarray]) -> pa.Array:
        return to_list_array(
            np.concatenate(ids).astype(np.int32),
            sizes_to_offsets([len(doc_tokens) for doc_tokens in ids]),
        )

    return _map_stored_documents(
        spark,
        store_dir,
        lit(True) if predicate is None else predicate,
        "ids array<int>",
        build_ids_column,
    )


def audit_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read back every document, replacing ``ids`` with ``ids_crc32``, the CRC-32 of the ids as 32-bit integers."""

    def compute_checksums(ids: list[np.ndarray]) -> pa.Array:
        return pa.array(
            [zlib.crc32(doc_tokens.astype("<u4")) for doc_tokens in ids], pa.int64()
        )

    return _map_stored_documents(
        spark, store_dir, lit(True), "ids_crc32 long", compute_checksums
    )
