"""Test BPE encoding and decoding against the sentencepiece library."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm.arrays import WordCache
from riskweave.llm.frames import resolve_tokenizer_path
from riskweave.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from riskweave.llm.queries import SENTENCEPIECE_MODEL_FILE
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

EDGE_CASE_TEXT_STRATEGY = st.text("aeinst  \n▁1é梦😀=-", max_size=300)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(
        pa.array(texts), WordCache(model.encode_words), None
    ).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None, derandomize=True)
@given(
    lists=st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0)),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece(model, library, lists):
    lists = [[1, *ids, 2] for ids in lists]
    assert model.decode(pa.array(lists, pa.list_(pa.int32()))) == library.decode(lists)


def test_encode_matches_sentencepiece_around_heap_threshold(model, library):
    texts = [
        pattern * n_repeats
        for pattern in (" ", "a", "ab", "=")
        for n_repeats in range(190, 210)
    ]
    texts.append(generate_text(1, 3000).replace(" ", ""))
    assert model.encode(
        pa.array(texts), WordCache(model.encode_words), None
    ).to_pylist() == library.encode(texts)


def test_full_cache_does_not_affect_encoding(model, library):
    cache = WordCache(model.encode_words, capacity=5)
    for text in (generate_text(seed % 3, 30) for seed in range(6)):
        assert model.encode(pa.array([text]), cache, None).to_pylist() == [
            library.encode(text)
        ]


def test_edge_case_rows_round_trip(spark, library):
    encoded_df = encode_pieces(
        documents(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        round_trip=True,
    )
    expected_ids = [
        (doc_id, library.encode(text or "", add_eos=True))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected_ids
    ]
    assert to_multiset(
        (doc_id, tuple(ids), text) for doc_id, ids, text in encoded_df.collect()
    ) == to_multiset(expected)
    assert to_multiset(
        decode_pieces(encoded_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    ) == to_multiset((doc_id, text) for doc_id, _, text in expected)


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark, model):
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, 264])], "doc_id long, ids array<int>"
    )
    assert sorted(
        decode_pieces(df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).collect()
    ) == [(1, ""), (2, ""), (3, "a")]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        model.decode(pa.array([[32_000]]))


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(
            documents(spark, []), resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        ).collect()
        == []
    )
