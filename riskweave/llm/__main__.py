"""CLI entry point for ``python -m riskweave.llm``. Exposes each operator as a Parquet-to-Parquet command."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from riskweave.cli import main
from riskweave.llm.decontamination import drop_contaminated
from riskweave.llm.language import drop_rejected, fit_language_identifier
from riskweave.llm.licenses import scan_licenses
from riskweave.llm.line_dedup import drop_duplicate_lines
from riskweave.llm.line_quality import fit_line_quality, score_quality
from riskweave.llm.near_duplicates import drop_near_duplicates
from riskweave.llm.pieces import decode_pieces, encode_pieces
from riskweave.llm.repetition import repetition_report
from riskweave.llm.token_store import audit_token_store, write_token_store
from riskweave.llm.tool_calls import link_tool_calls
from riskweave.sources.storage import write_table


def format_chats(
    spark: SparkSession, source: str, tools: str, output: str
) -> DataFrame:
    """Link, order and validate the tool calls in conversations, and write each message as canonical JSON."""
    return write_table(
        link_tool_calls(spark.read.parquet(source), spark.read.parquet(tools)), output
    )


def filter_languages(
    spark: SparkSession, source: str, output: str, labelled: str | None = None
) -> DataFrame:
    """Train a language identifier on the labelled data (default: the source) and drop the documents it rejects."""
    identifier = fit_language_identifier(spark.read.parquet(labelled or source))
    return write_table(drop_rejected(spark.read.parquet(source), identifier), output)


def rate_quality(
    spark: SparkSession, source: str, labels: str, output: str
) -> DataFrame:
    """Train a quality model on the labels, and score every document and line."""
    docs_df = spark.read.parquet(source)
    return write_table(
        score_quality(docs_df, fit_line_quality(docs_df, spark.read.parquet(labels))),
        output,
    )


def measure_repetition(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it."""
    return write_table(repetition_report(spark.read.parquet(source)), output)


def find_licenses(spark: SparkSession, source: str, output: str) -> DataFrame:
    """List the license notices in each document."""
    return write_table(scan_licenses(spark.read.parquet(source)), output)


def dedup_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Remove lines that are near-duplicates of earlier lines."""
    return write_table(drop_duplicate_lines(spark.read.parquet(source)), output)


def dedup_documents(
    spark: SparkSession, source: str, output: str, max_distance: int = 2
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return write_table(
        drop_near_duplicates(spark.read.parquet(source), max_distance=max_distance),
        output,
    )


def decontaminate(
    spark: SparkSession, source: str, benchmark: str, output: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return write_table(
        drop_contaminated(spark.read.parquet(source), spark.read.parquet(benchmark)),
        output,
    )


def encode(spark: SparkSession, source: str, model: str, output: str) -> DataFrame:
    """Encode text as SentencePiece token IDs."""
    return write_table(encode_pieces(spark.read.parquet(source), model), output)


def decode(spark: SparkSession, source: str, model: str, output: str) -> DataFrame:
    """Decode SentencePiece token IDs to text."""
    return write_table(decode_pieces(spark.read.parquet(source), model), output)


def store_tokens(
    spark: SparkSession, source: str, tokenizer: str, end_id: int, output: str
) -> DataFrame:
    """Write a compressed token store and audit it by reading it back."""
    write_token_store(spark.read.parquet(source), output, tokenizer, end_id)
    return audit_token_store(spark, output)


COMMANDS = (
    format_chats,
    filter_languages,
    rate_quality,
    measure_repetition,
    find_licenses,
    dedup_lines,
    dedup_documents,
    decontaminate,
    encode,
    decode,
    store_tokens,
)

if __name__ == "__main__":
    sys.exit(main(jobs=COMMANDS))
