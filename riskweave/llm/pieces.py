"""SentencePiece BPE encoding and decoding, vectorised across words.

The symbols of all words are stored in one flat array. Each round finds every word's best-ranked pair with a segmented
minimum, merges the leftmost such pair in all words at once, and compacts the array, until no mergeable pairs remain.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from riskweave.llm.arrays import (
    Kernel,
    WordCache,
    iter_batch_slices,
    sizes_to_offsets,
    byte_lookup_table,
    decode_code_points,
    group_sums,
    to_list_array,
    map_texts,
    to_string_array,
    to_utf8_bytes,
)
from riskweave.llm.frames import document_id, sanitized_text

_SPACE_MARKER = "\u2581"
# Vectorised merging takes one round per merge, so it is quadratic in word length. Longer words use a heap instead.
_MAX_VECTORIZED_LENGTH = 200
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
_PROBE_TEXT = "  \ufb01 \u2460\tA\u0301  b "


class SentencePieceModel:
    """Lookup tables for a BPE model with byte fallback and identity normalisation, apart from an added prefix space."""

    def __init__(self, model_path: str) -> None:
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        self.size = processor.get_piece_size()
        self.end_id = processor.eos_id()
        ids = list(range(self.size))
        pieces = [
            piece.replace(_SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)
        ]
        is_special = np.any(
            [
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_byte(ids),
            ],
            axis=0,
        )
        vocab = {
            pieces[piece_id]: piece_id for piece_id in ids if not is_special[piece_id]
        }
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        self.char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }

        self.merges = {
            vocab[piece[:split]] * self.size + vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        # The id ``size`` is the "no merge" sentinel and has the worst rank. Pieces with equal scores share a rank.
        self.pair_index = pd.Index(np.fromiter(self.merges, np.int64))
        self.pair_pieces = np.array([*self.merges.values(), self.size], np.int32)
        self.ranks = np.append(
            np.unique(-np.array(processor.get_score(ids)), return_inverse=True)[1],
            self.size,
        )
        mergeable_chars = set("".join(piece for piece in vocab if len(piece) > 1))
        self.loners = byte_lookup_table(
            bytes(byte for byte in range(128) if chr(byte) not in mergeable_chars)
        )

        surfaces = [
            (
                processor.decode([piece_id])
                if is_special[piece_id]
                else pieces[piece_id]
            ).encode()
            for piece_id in ids
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        initial_surfaces = [
            surface if is_special[piece_id] else surface.removeprefix(b" ")
            for piece_id, surface in enumerate(surfaces)
        ]
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self.visible = np.array([bool(surface) for surface in surfaces])

        sample_pieces = list(vocab)[::32]
        probes = [
            _PROBE_TEXT,
            " ".join(sample_pieces),
            "".join(sample_pieces),
            "\U0010ffff",
        ]
        expected = [processor.encode(probe) for probe in probes]
        if (
            self.encode(
                pa.array(probes), WordCache(self.encode_words), None
            ).to_pylist()
            != expected
        ):
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback and identity normalisation"
            )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_pieces[
            self.pair_index.get_indexer(left.astype(np.int64) * self.size + right)
        ]

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_indices: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Apply BPE merges in rounds, yielding the indices, sizes and symbols of the words completed in each round."""
        candidates = self._merged(symbols, np.roll(symbols, -1))
        candidates[np.cumsum(sizes) - 1] = self.size
        while len(word_indices):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(
                self.ranks[candidates] << 32 | np.arange(len(symbols)), starts
            )
            active = best >> 32 < self.size
            keep_mask = np.repeat(active, sizes)
            yield word_indices[~active], sizes[~active], symbols[~keep_mask]

            merge_pos = best[active] & 0xFFFFFFFF
            symbols[merge_pos], candidates[merge_pos], keep_mask[merge_pos + 1] = (
                candidates[merge_pos],
                self.size,
                False,
            )
            pos_in_word = merge_pos - starts[active]
            symbols = symbols[keep_mask]
            candidates = candidates[keep_mask]
            word_indices = word_indices[active]
            sizes = sizes[active] - 1
            merge_pos = np.cumsum(sizes) - sizes + pos_in_word
            changed = np.concatenate(
                [merge_pos[pos_in_word > 0] - 1, merge_pos[pos_in_word < sizes - 1]]
            )
            candidates[changed] = self._merged(symbols[changed], symbols[changed + 1])

    def _merge_from_heap(self, symbols: list[int | None]) -> list[int]:
        """Apply the same merges as ``_merge_in_rounds`` to a single long word, using a priority queue."""
        end, heap = len(symbols), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def lookup_merge(left: int) -> int | None:
            has_pair = left >= 0 and symbols[left] is not None and next_pos[left] < end
            return (
                self.merges.get(symbols[left] * self.size + symbols[next_pos[left]])
                if has_pair
                else None
            )

        def push_candidate(left: int) -> None:
            if (piece_id := lookup_merge(left)) is not None:
                heapq.heappush(heap, (int(self.ranks[piece_id]), left, piece_id))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == piece_id:
                right = next_pos[left]
                (
                    symbols[left],
                    symbols[right],
                    next_pos[left],
                    prev_pos[next_pos[right]],
                ) = (piece_id, None, next_pos[right], left)
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]

    def _first_symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols and their count per word. Out-of-vocabulary characters fall back to bytes."""
        data, offsets = to_utf8_bytes(words)
        codes, unique_chars = pd.factorize(decode_code_points(data))
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = np.array(
            [self.char_ids.get(char, -1) for char in unique_chars.tolist()], np.int32
        )[codes]
        char_ids = char_ids[np.cumsum(is_lead_byte) - 1]
        keep_mask = is_lead_byte | (char_ids < 0)
        return np.where(char_ids < 0, self.byte_ids[data], char_ids)[
            keep_mask
        ], group_sums(keep_mask, offsets)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as piece ids. Words must be non-empty."""
        symbols, sizes = self._first_symbols(words)
        offsets = sizes_to_offsets(sizes)
        is_short = sizes <= _MAX_VECTORIZED_LENGTH
        parts = list(
            self._merge_in_rounds(
                symbols[np.repeat(is_short, sizes)],
                np.flatnonzero(is_short),
                sizes[is_short],
            )
        )
        for word_index in np.flatnonzero(~is_short):
            merged = self._merge_from_heap(
                symbols[offsets[word_index] : offsets[word_index + 1]].tolist()
            )
            parts.append(([word_index], [len(merged)], np.array(merged, np.int32)))
        word_indices, sizes, symbols = map(np.concatenate, zip(*parts))
        return to_list_array(symbols, sizes_to_offsets(sizes)).take(
            np.argsort(word_indices)
        )

    def encode(
        self, texts: pa.Array, cache: WordCache, end_id: int | None
    ) -> pa.ListArray:
        """Encode each text, splitting words where no piece can span: before spaces and around unmergeable characters."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARKER, " "), " "
        )
        data, text_offsets = to_utf8_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == ord(" ")
        is_unmergeable = self.loners.take(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] | is_unmergeable[1:] | is_unmergeable[:-1]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return cache.encode(
            to_string_array(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
            end_id,
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids, stripping the prefix space added by encoding from its first visible piece."""
        piece_ids = ids.flatten().to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        if ((piece_ids < 0) | (piece_ids >= self.size)).any():
            raise ValueError(f"Piece ids must lie between 0 and {self.size - 1}")
        visible_pos = np.append(np.flatnonzero(self.visible[piece_ids]), len(piece_ids))
        first_visible = visible_pos[np.searchsorted(visible_pos, offsets[:-1])]
        piece_ids[first_visible[first_visible < offsets[1:]]] += self.size
        data, piece_offsets = to_utf8_bytes(self.surfaces.take(piece_ids))
        return [
            _decode_utf8(chunk.tobytes())
            for chunk in np.split(data, piece_offsets[offsets[1:-1]])
        ]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def encode_pieces(
    docs: DataFrame, model_path: str, add_eos: bool = True, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``ids``, matching the sentencepiece library's output.

    ``add_eos`` appends the EOS id. With ``round_trip``, a ``decoded`` column holds the text decoded from the ids. Null
    text is treated as empty and yields only the EOS id. Rows are encoded independently and are not deduplicated. The
    model file is read on the driver.
    """
    model = SentencePieceModel(model_path)

    def make_kernel() -> Kernel:
        cache = WordCache(model.encode_words)

        def kernel(texts: pa.Array) -> list:
            ids = model.encode(texts, cache, model.end_id if add_eos else None)
            return [ids, model.decode(ids)] if round_trip else [ids]

        return kernel

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(docs.select(document_id(), sanitized_text()), make_kernel, schema)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Control ids and nulls produce no text, and each invalid UTF-8 byte is replaced with U+FFFD. An out-of-vocabulary id
    raises an error.
    """
    model = SentencePieceModel(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch, batch["ids"].value_lengths()):
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
                )

    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")
    return encoded_df.select(document_id(), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )
