"""Shared executor-side helpers for processing text as flat NumPy arrays, a few megabytes at a time.

A ragged array is stored as flat ``values`` plus ``offsets``: group ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# An odd multiplier with well-mixed bits, for polynomial hashes modulo 2**64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Kernel = Callable[[pa.Array], Sequence]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each group. Empty groups sum to zero."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets, without copying the bytes."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes to Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash small integers to distinct pseudo-random 64-bit values with the SplitMix64 finaliser."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def factorize_strings(strings: pa.Array) -> np.ndarray:
    """Dictionary-encode strings, returning one integer code per element. Only equal strings share a code."""
    return strings.dictionary_encode().indices.to_numpy()


class TextLayout:
    """Line and word boundaries for a batch of texts. Words are delimited by ASCII whitespace.

    ``data`` holds the concatenated bytes of all texts, each terminated by a newline. Offset arrays are named
    ``<group>_<elements>``: for example, ``line_words`` holds the word offsets of each line.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bytes = to_utf8_bytes(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self.line_bytes = np.concatenate(
            [[0], np.flatnonzero(self.data == ord("\n")) + 1]
        )
        self.text_lines = np.searchsorted(self.line_bytes, self.text_bytes)
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.word_starts = word_boundaries[0::2]
        self.word_ends = word_boundaries[1::2]
        self.words = to_string_array(
            self.data[in_word], sizes_to_offsets(self.word_ends - self.word_starts)
        )
        self.line_words = np.searchsorted(self.word_starts, self.line_bytes)
        self.text_words = self.line_words[self.text_lines]

    def word_lengths(self) -> np.ndarray:
        """Return the length of each word in characters."""
        return pc.utf8_length(self.words).to_numpy()

    def count_bytes(self, lookup_table: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the bytes that match a ``byte_lookup_table`` between each pair of consecutive offsets."""
        return np.diff(
            np.searchsorted(np.flatnonzero(lookup_table.take(self.data)), offsets)
        )


def iter_batch_slices(
    batch: pa.RecordBatch, row_sizes: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of whole rows, each exceeding ``SLICE_BYTES`` by at most one row."""
    row_offsets = sizes_to_offsets(row_sizes.to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(row_offsets // SLICE_BYTES, prepend=-1))
    return (
        batch[start:end]
        for start, end in pairwise([*slice_starts.tolist(), len(batch)])
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield a task's rows in size-bounded slices, each as a pair of the passthrough columns and the ``text`` column."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch, pc.binary_length(batch["text"])):
            yield batch_slice.drop_columns("text"), batch_slice["text"].cast(
                pa.string()
            )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``SLICE_BYTES``, unless the session already sets a limit.

    By default a batch can reach 64 MB, and each task holds several copies of it off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def map_texts(
    df: DataFrame, kernel_factory: Callable[[], Kernel], output_ddl: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns a kernel computes from it. Each task creates one kernel."""
    schema = StructType(
        [field for field in df.schema if field.name != "text"]
        + StructType.fromDDL(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel = None
        for passthrough, texts in iter_text_slices(batches):
            kernel = kernel or kernel_factory()
            yield pa.record_batch(
                [*passthrough.columns, *kernel(texts)], schema=arrow_schema
            )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


class WordCache:
    """Encodes texts word by word, caching the token IDs of up to ``capacity`` distinct words.

    There is no eviction: the cache keeps the first words seen, which include the most frequent ones.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], capacity: int = 400_000
    ) -> None:
        self.encode_words = encode_words
        self.capacity = capacity
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, words: pa.Array, text_offsets: np.ndarray, end_id: int | None
    ) -> pa.ListArray:
        """Return the token IDs of each text from its words, appending ``end_id`` if given."""
        dict_encoded = words.dictionary_encode()
        # Look up the cached words in the batch's much smaller dictionary to avoid building a large hash table.
        matches = pc.index_in(self.words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        ids = self.ids
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(ids) + np.arange(len(cache_misses))
            new_words = dict_encoded.dictionary.take(cache_misses)
            ids = pa.concat_arrays([ids, self.encode_words(new_words)])
            if len(self.words) < self.capacity:
                self.words, self.ids = (
                    pa.concat_arrays([self.words, new_words])[: self.capacity],
                    ids[: self.capacity],
                )
        ids_by_word = ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        values = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[text_offsets]
        if end_id is not None:
            values = np.insert(values, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(values, offsets)
