"""Test encoding against SentencePiece, and check BPE-dropout round trips and invariants."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from pulsecard.llm import pieces
from pulsecard.llm.arrays import splitmix64
from pulsecard.llm.queries import dropout_token_ids
from tests.llm.corpus import EDGE_CASE_IDS, column, make_documents, generate_text

TEXTS = [
    generate_text(400, seed=0),
    "thereafter" * 30,
    " " * 70 + "x",
    "a\r\n\tb  漢字😀 ",
    " ",
    "",
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def encode_texts(vocabulary, texts, dropout):
    return vocabulary.encode(
        pa.array(texts, pa.string()), pa.array(np.arange(len(texts))), dropout
    )


@settings(max_examples=50, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text("the \n")
    )
)
def test_ids_match_sentencepiece_without_dropout(vocabulary, library, texts):
    assert encode_texts(vocabulary, [*texts, *TEXTS], 0).to_pylist() == library.encode(
        [*texts, *TEXTS]
    )


@settings(max_examples=50, deadline=None, database=None)
@given(st.lists(st.text() | st.text("▁ the<s>")), st.sampled_from([0, 0.3, 1]))
def test_encode_decode_round_trip(vocabulary, texts, dropout):
    assert (
        vocabulary.decode(encode_texts(vocabulary, texts, dropout)).to_pylist() == texts
    )


@pytest.mark.parametrize("dropout", [0.1, 0.6])
def test_dropout_matches_reference_bpe(vocabulary, library, dropout):
    def hash64(value):
        return splitmix64(np.array([value % 2**64], np.uint64)).item()

    def reference_encode(key, text):
        symbols = list(enumerate(f" {text}".replace(" ", "▁")))
        while True:
            merge_candidates = [
                (-library.get_score(piece_id), i)
                for i, ((offset, left), (_, right)) in enumerate(pairwise(symbols))
                if (piece_id := library.piece_to_id(left + right)) != library.unk_id()
                and hash64(hash64(key) + offset) * (hash64(piece_id) | 1) % 2**64
                >= round(dropout * 2**64)
            ]
            if not merge_candidates:
                return [library.piece_to_id(symbol) for _, symbol in symbols]
            _, i = min(merge_candidates)
            symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]

    texts = [
        "the other mother thereafter gathered nothing",
        "thereafter" * 8,
        "aaaaaaa banana",
    ]
    expected = [reference_encode(key, text) for key, text in enumerate(texts)]
    assert (
        encode_texts(vocabulary, texts, dropout).to_pylist()
        == expected
        != library.encode(texts)
    )


def test_vectorized_and_heap_encoders_skip_same_merges(vocabulary, monkeypatch):
    vectorized_ids = encode_texts(vocabulary, TEXTS, 0.3)
    monkeypatch.setattr(pieces, "_WORD_WIDTHS", (1,))
    assert encode_texts(vocabulary, TEXTS, 0.3) == vectorized_ids


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_token_count_matches_sentencepiece_sampling(
    vocabulary, library, dropout
):
    text = generate_text(20_000, seed=1)
    (ids,) = encode_texts(vocabulary, [text], dropout).to_pylist()
    sampled = library.encode(text, enable_sampling=True, alpha=dropout)
    assert (
        len(ids) == pytest.approx(len(sampled), rel=0.01)
        and library.decode(ids) == text
    )


def test_ids_depend_on_seed_and_key_but_not_partitioning(spark, vocabulary):
    docs = make_documents(spark, [generate_text(100, seed=0)] * 6)
    baseline, repartitioned, reseeded = (
        column(pieces.encode(df, vocabulary, seed=seed), "token_ids")
        for df, seed in ((docs.coalesce(1), 1), (docs.repartition(3), 1), (docs, 2))
    )
    assert (
        baseline == repartitioned
        and len({tuple(ids) for ids in baseline + reseeded}) == 12
    )


def test_query_round_trips_every_document(spark, small):
    assert column(dropout_token_ids(spark, small), "round_trip") == [True] * 200


def test_edge_case_rows(odd_docs, vocabulary):
    encoded_df = pieces.encode(odd_docs.withColumn("token_ids", lit("old")), vocabulary)
    round_trips = pieces.decode("token_ids", vocabulary) == coalesce("text", lit(""))
    assert column(encoded_df.withColumn("same", round_trips), "same") == [True] * len(
        EDGE_CASE_IDS
    )


def test_decode_ignores_null_control_and_out_of_range_ids(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [1, None, *library.encode("fine"), -4, 10**6],
        [library["<0xFF>"]],
    ]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<long>")
    texts = column(df.withColumn("text", pieces.decode("ids", vocabulary)), "text")
    assert texts == ["", "", "fine", "�"]
