"""Test lattice encoding against the SentencePiece library, and that decoding round-trips exactly."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from skyledger.llm import piece_model, pieces, queries
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, make_documents_df
from tests.support.compare import collect_sorted
from tests.support.rows import make_df


@pytest.fixture(scope="module")
def model():
    return queries.read_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ[queries.TOKENIZER_DIR_ENV_VAR]) / queries.PIECE_MODEL_FILE)
    )


@pytest.fixture
def unigram():
    """Return a synthetic unigram model without byte-fallback pieces."""
    proto, rng = ModelProto(), Random(1)
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in (
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁ab",
        "cab",
        "c▁b",
    ):
        proto.pieces.add(piece=piece, score=-rng.uniform(1, 6))
    return proto


def encode_texts(spark, texts, model) -> list[list[int]]:
    return [
        ids
        for _, ids in collect_sorted(
            pieces.encode(make_documents_df(spark, texts), model)
        )
    ]


def test_bpe_ids_match_sentencepiece(spark, model, library):
    rng = Random(2)
    parts = [
        *"aaelnst  .-=*/\n\r0é",
        "the",
        "ing",
        "    ",
        "при",
        "вет",
        "日本",
        "😀",
        "𠀀",
        "<s>",
        "\x00",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [
        f"x{character * length}y" for character in " a-." for length in range(1, 50)
    ]
    assert encode_texts(spark, texts, model) == library.encode(texts)


def test_unigram_ids_match_sentencepiece(spark, unigram, tmp_path):
    path, rng = tmp_path / "unigram.model", Random(3)
    path.write_bytes(unigram.SerializeToString())
    texts = [*("".join(rng.choices("abc ", k=12)) for _ in range(100)), "abéc"]
    assert encode_texts(spark, texts, piece_model.load(path)) == SentencePieceProcessor(
        str(path)
    ).encode(texts)


def test_rejects_model_with_non_identity_normalizer(unigram, tmp_path):
    unigram.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(unigram.SerializeToString())
    with pytest.raises(ValueError, match="identity"):
        piece_model.load(tmp_path / "lossy.model")


def test_decode_skips_control_null_and_out_of_range_ids(spark, model, library):
    rows = [
        ([1, *library.encode(" a"), None, -1, 10**6, 2],),
        ([model.byte_ids[0xE2]],),
        ([],),
        (None,),
    ]
    decoded = make_df(spark, rows, "ids array<int>").select(
        pieces.decode(F.col("ids"), model)
    )
    assert [text for (text,) in decoded.collect()] == [" a", "\ufffd", "", None]


def test_edge_case_rows_round_trip(odd_docs, no_docs, model):
    encoded = pieces.encode_with_round_trip_check(odd_docs, model)
    actual = collect_multiset(
        encoded, "doc_id", "round_trip", F.isnull("piece_ids"), F.col("n_pieces") == 0
    )
    assert actual == Counter(
        (doc_id, True, text is None, not text) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert pieces.encode_with_round_trip_check(no_docs, model).collect() == []


def test_sample_encoding_matches_sentencepiece_and_reuses_word_shuffle(
    spark, sample_dir, library, capsys
):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.piece_encoding(spark, sample_dir)
    actual = {row.doc_id: (row.piece_ids, row.round_trip) for row in result.collect()}
    assert actual == {
        doc_id: (library.encode(text), True) for doc_id, text in texts.items()
    }
    result.explain()
    assert "ReusedExchange" in capsys.readouterr().out
