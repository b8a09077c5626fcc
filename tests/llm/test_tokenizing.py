import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reshapekit.llm.jobs import encode_and_verify
from reshapekit.llm.tokenizing.double_array import DoubleArrayTrie
from reshapekit.llm.tokenizing.unigram import UnigramTokenizer
from reshapekit.llm.tokenizing.vocabulary import (
    DEFAULT_MODEL,
    UNKNOWN,
    Piece,
    Vocabulary,
    read_vocabulary,
)
from tests.helpers import assert_column_mapping, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, random_text


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return UnigramTokenizer(vocabulary)


def encode(tokenizer, *texts):
    return tokenizer.encode_batch(pa.array(texts, pa.string())).to_pylist()


def build_unigram_model_file(pieces: list[Piece]) -> bytes:
    """Serialize a unigram model that uses byte fallback and preserves whitespace."""

    def encode_field(field_number: int, data: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(data)]) + data

    encoded_pieces = [
        encode_field(
            1,
            encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind),
        )
        for text, score, kind in pieces
    ]
    return (
        b"".join(encoded_pieces)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x18\x01\x20\x00")
    )


@settings(max_examples=100)
@given(
    st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4)),
    st.text("ab\x00ÿc", max_size=30),
)
def test_trie_finds_all_key_occurrences(keys, text):
    entries = {key.encode(): n for n, key in enumerate(keys)}
    data = text.encode()
    starts = np.arange(len(data))
    matches = DoubleArrayTrie(entries).matches(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    assert sorted(zip(*matches)) == sorted(
        (start, start + len(key), n)
        for key, n in entries.items()
        for start in starts
        if data.startswith(key, start)
    )


@settings(max_examples=200)
@given(
    st.dictionaries(st.text("aé▁", min_size=2, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("aé ", max_size=10), max_size=4),
)
def test_viterbi_finds_optimal_segmentation(multichar_scores, texts):
    scores = {"a": -4, "é": -4, "▁": -4, **multichar_scores}
    pieces = [
        Piece("<unk>", kind=UNKNOWN),
        *(Piece(*entry) for entry in scores.items()),
    ]

    def iter_segmentations(text):
        if not text:
            yield []
        for piece in filter(text.startswith, scores):
            yield from (
                [piece, *rest] for rest in iter_segmentations(text[len(piece) :])
            )

    def score_segmentation(segments):
        return sum(map(scores.get, segments)), [
            len(piece) for piece in reversed(segments)
        ]

    for text, ids in zip(
        texts, encode(UnigramTokenizer(Vocabulary(pieces, False)), *texts)
    ):
        assert [pieces[n].text for n in ids] == max(
            iter_segmentations(text.replace(" ", "▁")), key=score_segmentation
        )


def test_token_ids_match_sentencepiece(vocabulary, tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(build_unigram_model_file(vocabulary.pieces))
    rng = random.Random(2)
    texts = [random_text(rng, 12) for _ in range(200)] + [
        "Hello,\tworld!\n",
        " x ",
        "🦩\x00",
        "",
    ]
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    expected = processor.encode(texts, num_threads=1)
    assert (
        encode(UnigramTokenizer(read_vocabulary(str(model_path))), *texts) == expected
    )


def test_sentencepiece_decodes_default_model_token_ids(tokenizer):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    text = "  Größe 日本語\n🦩 of   spaces "
    assert processor.decode(encode(tokenizer, text)[0]) == text


@settings(max_examples=100)
@given(st.lists(st.text() | st.text(" ▁a\n"), max_size=5))
def test_encode_decode_round_trip(tokenizer, texts):
    decoded = tokenizer.decode_batch(
        tokenizer.encode_batch(pa.array(texts, pa.string()))
    )
    assert decoded.cast(pa.string()).to_pylist() == texts


def test_out_of_vocabulary_character_is_one_unknown_token_without_byte_fallback():
    pieces = [Piece("<unk>", kind=UNKNOWN), Piece("▁", -1), Piece("a", -1)]
    assert encode(UnigramTokenizer(Vocabulary(pieces)), "a日a", None) == [
        [1, 2, 0, 2],
        [],
    ]


def test_decodes_edge_case_token_ids(spark, vocabulary, tokenizer):
    piece_to_id = {piece.text: n for n, piece in enumerate(vocabulary.pieces)}
    word_id = piece_to_id["▁the"]
    lead_byte_id = piece_to_id["<0xC3>"]
    cases = {
        None: "",
        (): "",
        (word_id, 2, word_id): "the the",
        (-1, None): " ⁇  ⁇ ",
        (lead_byte_id,): "�",
    }
    assert_column_mapping(spark, tokenizer.decode, cases, "array<int>")


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = make_edge_case_rows()
    result = encode_and_verify(documents(spark, rows)).collect()
    assert len(result) == len(rows) and all(row.round_trip for row in result)
    assert sum(row.n_pieces == 0 for row in result) == sum(not text for _, text in rows)
    assert encode_and_verify(documents(spark, [])).count() == 0
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    assert "Exchange" not in get_physical_plan(encode_and_verify(docs))
