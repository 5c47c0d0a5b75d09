from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    get_final_plan,
    generate_words,
)
from tillhouse.llm import queries
from tillhouse.llm.sentence_pieces import SentencePieceCodec


@pytest.fixture(scope="module")
def library():
    model_path = queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    return SentencePieceProcessor(model_file=model_path, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec(spark):
    return SentencePieceCodec(
        spark, queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


def test_codec_matches_sentencepiece_on_edge_cases_across_blocks(frame, codec, library):
    rng = random.Random(0)
    parts = [" ", "  ", "▁", "\n", "\r", "a", "the", "é", "😀", "{", "1"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 30_000)), "x" * 20_000]
    rows = [(None, "no id"), *enumerate(texts), *enumerate(texts[:5])]
    documents = frame(
        [(*row, 1, 2) for row in rows], f"{DOCUMENT_SCHEMA}, block int, ids int"
    )
    encoded = codec.encode(documents, block_bytes=8_000)
    result = encoded.withColumn("text", codec.decode("ids")).collect()
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in result
    ) == Counter((doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_input_with_no_words(frame, codec, rows):
    encoded = codec.encode(frame(rows, DOCUMENT_SCHEMA)).collect()
    assert sorted(map(tuple, encoded)) == [(doc_id, [1, 2]) for doc_id, _ in rows]


def test_null_or_empty_ids_decode_to_empty_string(frame, codec):
    decoded = frame([(None,), ([],)], "ids array<int>").select(codec.decode("ids"))
    assert [row[0] for row in decoded.collect()] == ["", ""]


def test_query_matches_sentencepiece_with_only_two_shuffles(
    spark, generated_dir, library
):
    def compute_count_and_digests(text: str) -> tuple:
        ids = library.encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    documents = queries.read_table(spark, generated_dir, "documents").collect()
    result = queries.sentence_piece_round_trip(spark, generated_dir)
    assert sorted(result.collect()) == sorted(
        (row.doc_id, *compute_count_and_digests(row.text)) for row in documents
    )
    assert get_final_plan(result).count("Exchange") == 2
    assert not [table for table in spark.catalog.listTables() if "blocks" in table.name]
