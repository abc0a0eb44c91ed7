"""End-to-end tests for the LLM jobs on the sample dataset and for the encode and decode commands."""

import hashlib
import zlib

import pandas as pd
import pytest
import sentencepiece
from tokenizers import Tokenizer
from riskweave.cli import main
from riskweave.llm import queries
from riskweave.llm.__main__ import COMMANDS
from riskweave.llm.frames import resolve_tokenizer_path
from riskweave.sources.tables import table_path
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pd.read_parquet(table_path(sample_dir, "documents"))
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def result(spark, sample_dir, docs):
    def run_job(job):
        output = (
            job(spark, sample_dir)
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .sort_index()
        )
        assert output.index.equals(docs.index)
        return output

    return run_job


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(doc_ids, num_folds, fold):
    return [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in doc_ids]


def test_stored_tokens_match_tokenizers_library(result, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in docs.text
    ]
    actual = result(queries.compressed_token_store)
    assert list(actual.ids_crc32) == [
        zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)) for ids in token_ids
    ]
    assert list(actual.start + actual.n_tokens) == list(
        pd.Series(map(len, token_ids)).cumsum()
    )


def test_piece_digests_match_sentencepiece_library(result, docs):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    token_ids = processor.encode(list(docs.text), add_eos=True)
    expected = [
        [len(ids), sha256(" ".join(map(str, ids))), sha256(processor.decode(ids))]
        for ids in token_ids
    ]
    assert result(queries.piece_round_trip).to_numpy().tolist() == expected


def test_quality_model_predicts_held_out_labels_and_rules_keep_good_documents(
    result, sample_dir
):
    labels = pd.read_parquet(table_path(sample_dir, "labels")).set_index("doc_id")
    scored = result(queries.line_quality_scores)
    assert list(scored.held_out) == in_fold(scored.index, 5, 0)
    assert (
        scored.join(labels, how="inner")
        .query("held_out")
        .eval("predicted == quality")
        .mean()
        >= 0.97
    )
    rule_results = result(queries.repetition_coverage).join(labels, how="inner")
    assert rule_results.query("quality == 1 and not base_failed").kept.mean() >= 0.98


def test_predicts_language_of_held_out_documents(result, docs):
    predictions = result(queries.language_predictions)
    assert list(predictions.held_out) == in_fold(predictions.index, 3, 1)
    assert (predictions.lang_pred == docs.lang)[predictions.held_out].mean() >= 0.98
    assert predictions.rejected.mean() < 0.02


def test_duplicate_documents_share_a_component_and_are_emptied_by_line_dedup(
    result, docs
):
    groups = result(queries.simhash_groups)
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert groups.groupby(docs.text).component_id.nunique().eq(1).all()
    deduped = result(queries.fuzzy_line_dedup)
    assert (
        docs.text.duplicated().any()
        and deduped.text[docs.text.duplicated()].eq("").all()
    )
    assert (
        deduped.text.str.split("\n")
        .explode()
        .loc[lambda lines: lines.str.contains(r"\w")]
        .is_unique
    )


def test_detects_benchmark_contamination_and_licenses(result, docs, sample_dir):
    items = pd.read_parquet(table_path(sample_dir, "benchmark")).text
    contains_item = docs.text.map(lambda text: any(item in text for item in items))
    flagged = result(queries.benchmark_contamination).contaminated
    assert (
        contains_item.any()
        and flagged[contains_item].all()
        and flagged[~contains_item].mean() < 0.005
    )
    licenses = result(queries.license_labels)
    assert licenses.base_labels.str.contains("mit").equals(
        docs.text.str.contains("MIT License")
    )
    assert (
        licenses.labels[docs.text.str.contains("Licensed under CC BY-NC")]
        .str.contains("cc-by-nc")
        .all()
    )


def test_encode_and_decode_commands_round_trip_a_parquet_table(spark, tmp_path):
    documents(spark, [(1, "Hello,  wörld")]).write.parquet(f"{tmp_path}/source")
    model_arg = f"--model={resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)}"
    for command, source in (("encode", "source"), ("decode", "encode")):
        assert (
            main(
                [
                    command,
                    f"--source={tmp_path}/{source}",
                    model_arg,
                    f"--output={tmp_path}/{command}",
                ],
                COMMANDS,
            )
            == 0
        )
    assert spark.read.parquet(f"{tmp_path}/decode").collect() == [(1, "Hello,  wörld")]
