"""Tests that encoding matches SentencePiece and a reference BPE encoder, and round-trips losslessly."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.arrays import mix64
from landfall.llm.pieces import DEFAULT_MODEL, decode, encode
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_texts, generate_prose
from tests.support import get_physical_plan, collect_sorted

TEXTS = [
    *(text for text in EDGE_CASE_TEXTS if text is not None and "▁" not in text),
    *generate_random_texts([*" \nab=é漢😀", "the", "ing", "    "], 200, 30),
    *(
        unit * count
        for unit in ("a", " ", "the", "-")
        for count in (19, 20, 21, 63, 64, 65, 130)
    ),
    generate_prose(300, 1),
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def reference_bpe_encode(processor, text, key, dropout):
    """Encode with naive BPE-dropout, rescanning all adjacent pairs for the best undropped merge at each step."""
    symbols = list(enumerate((" " + text).replace(" ", "▁"))) if text else []
    dropped = set()
    while True:
        pairs = [
            (offset, processor.piece_to_id(left + right))
            for (offset, left), (_, right) in zip(symbols, symbols[1:])
        ]
        candidates = [
            (-processor.get_score(pair[1]), i)
            for i, pair in enumerate(pairs)
            if pair[1] and pair not in dropped
        ]
        if not candidates:
            break
        best_index = min(candidates)[1]
        offset, piece_id = pairs[best_index]
        if mix64(np.array([key + (offset << 20 | piece_id)], np.uint64))[0] >> 32 < int(
            dropout * 2**32
        ):
            dropped.add((offset, piece_id))
        else:
            symbols[best_index : best_index + 2] = [
                (offset, processor.id_to_piece(piece_id))
            ]
    symbol_pieces = (
        [s] if processor.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    )
    return [
        processor.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces
    ]


@pytest.mark.parametrize("dropout", [0, 1e-12])
def test_token_ids_match_sentencepiece_without_dropout(model, library, dropout):
    keys = np.arange(len(TEXTS), dtype=np.uint64)
    assert model.encode(pa.array(TEXTS), keys, dropout).to_pylist() == library.encode(
        TEXTS
    )


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_hash_based_dropout_matches_reference_encoder(model, library, dropout):
    texts = [text[:200] for text in TEXTS]
    ids = model.encode(
        pa.array(texts), np.arange(len(texts), dtype=np.uint64), dropout
    ).to_pylist()
    assert ids == [
        reference_bpe_encode(library, text, key, dropout)
        for key, text in enumerate(texts)
    ]


def test_dropout_token_count_is_close_to_sentencepiece_sampling(model, library):
    text = generate_prose(20_000, 2)
    token_count = len(model.encode(pa.array([text]), np.zeros(1, np.uint64), 0.2)[0])
    assert token_count == pytest.approx(
        len(library.encode(text, enable_sampling=True, alpha=0.2)), rel=0.02
    )


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text(" ▁ab\n\0"), min_size=1), st.sampled_from([0, 0.1, 1])
)
def test_arbitrary_text_round_trips(model, texts, dropout):
    ids = model.encode(pa.array(texts), np.arange(len(texts), dtype=np.uint64), dropout)
    assert model.decode(ids).to_pylist() == texts


def test_edge_case_and_long_documents_round_trip_through_spark(docs, model):
    docs_df = docs([*EDGE_CASE_TEXTS, generate_prose(200_000, 3), "a" * 20_000])
    encoded_df = encode(docs_df, model)
    assert collect_sorted(
        decode(encoded_df.drop("text"), model).select(docs_df.columns)
    ) == collect_sorted(docs_df)
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids or ())
        for row in encoded_df.collect()
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_segmentation_depends_on_seed_and_key_but_not_partitioning(docs, model):
    duplicates_df = docs([generate_prose(100, 4)] * 5)
    seed1_rows = collect_sorted(
        encode(duplicates_df, model, seed=1).select("doc_id", "token_ids")
    )
    assert seed1_rows == collect_sorted(
        encode(duplicates_df.repartition(3), model, seed=1).select(
            "doc_id", "token_ids"
        )
    )
    seed2_rows = collect_sorted(
        encode(duplicates_df, model, seed=2).select("doc_id", "token_ids")
    )
    assert len({tuple(ids) for _, ids in seed1_rows + seed2_rows}) == 10


def test_decode_handles_null_special_and_invalid_token_ids(model, library):
    word_id = library.piece_to_id("▁a")
    sequences = [
        None,
        [],
        [1, word_id, 2],
        [word_id, -1, 32_000, None, 0],
        [library.piece_to_id("<0xFF>")],
    ]
    ids = pa.array(sequences, pa.list_(pa.int32()))
    assert model.decode(ids).to_pylist() == [
        None,
        "",
        "a",
        "a" + "\ufffd" * 4,
        "\ufffd",
    ]
