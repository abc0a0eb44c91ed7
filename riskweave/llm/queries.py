"""Jobs that run the corpus operators on a data directory with ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from riskweave.llm.decontamination import contamination_report
from riskweave.llm.frames import resolve_tokenizer_path
from riskweave.llm.language import fit_language_identifier, identify_languages
from riskweave.llm.licenses import scan_licenses
from riskweave.llm.line_dedup import dedup_lines
from riskweave.llm.line_quality import fit_line_quality, score_quality
from riskweave.llm.near_duplicates import near_duplicate_groups
from riskweave.llm.pieces import encode_pieces
from riskweave.llm.repetition import repetition_report
from riskweave.llm.token_store import audit_token_store, write_token_store
from riskweave.sources.storage import new_scratch_dir
from riskweave.sources.tables import read_table

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
STORE_EOS_ID = 2
MIN_QUALITY = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Flag rows assigned to ``fold`` by the CRC-32 of ``doc_id`` as a string. Null ids belong to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def compressed_token_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's token offset, token count, checksum and compressed size."""
    store_dir = output_dir or f"{new_scratch_dir(spark)}/tokens"
    write_token_store(
        _read_documents(spark, data_dir),
        store_dir,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        STORE_EOS_ID,
    )
    return audit_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "n_bytes"
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a fifth of the labels held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = fit_line_quality(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        size("lines").alias("n_lines"),
        size(array_remove("lines.good", True)).alias("n_bad_lines"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return each document's text and number of removed lines."""
    deduped_df = dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))
    return deduped_df.select(
        "row.doc_id", "row.text", size("removed").alias("n_removed_lines")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and similarity."""
    report = contamination_report(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    items = array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items")
    return report.select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), "similarity", items
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the documents held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece and return its token count and hashes of the ids and text."""
    encoded_df = encode_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filters."""
    return repetition_report(_read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    label_columns = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return scanned_df.withColumns({**label_columns, "n_matches": size("matches")}).drop(
        "matches"
    )
