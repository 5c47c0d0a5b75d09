from __future__ import annotations

import math
import random
import struct
import zlib
from collections import Counter
from itertools import chain, groupby
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    get_final_plan,
    generate_words,
)
from tillhouse.llm import queries
from tillhouse.llm.bin_search import best_fit_decreasing, improve_by_swaps
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.token_pieces import CachingWordEncoder


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


def expected_pieces(tokenizer_path: str, rows, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            pieces[doc_id, piece_index, start, end - start, checksum] += 1
    return pieces


def get_sequence_lengths(pieces) -> list[int]:
    lengths = []
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence_pieces in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        lengths.append(0)
        for piece in sequence_pieces:
            assert piece.offset == lengths[-1]
            lengths[-1] += piece.length
    return lengths


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_swaps_preserve_items_and_never_worsen_best_fit(lengths):
    before = best_fit_decreasing(lengths, 30)
    after = improve_by_swaps(best_fit_decreasing(lengths, 30), 30)
    assert sorted(chain(*after)) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in after) and len(after) <= len(before)
    assert sum(sum(items) ** 2 for items in after) >= sum(
        sum(items) ** 2 for items in before
    )


@pytest.mark.parametrize(
    "bins, fills",
    [([[6], [3]], [9]), ([[5, 4], [5, 3]], [7, 10]), ([[5, 2, 2], [5, 4]], [8, 10])],
    ids=["move", "one for one", "two for one"],
)
def test_each_swap_type(bins, fills):
    assert sorted(map(sum, improve_by_swaps(bins, 10))) == fills


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = [4, 3, 3] * 60
    assert len(best_fit_decreasing(lengths, 10)) == 70
    assert len(improve_by_swaps(best_fit_decreasing(lengths, 10), 10)) == 60


def test_caching_word_encoder_matches_tokenizer(path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    parts = [
        *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2029\u202f\u205f\u3000éa1.😀",
        " ",
        "  ",
        "'s",
    ]
    encoder = CachingWordEncoder(Path(path).read_text("utf-8"))
    for _ in range(3):
        texts = [
            "".join(rng.choices([*parts, "<|endoftext|>"], k=12)) for _ in range(2000)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_edge_cases_across_multiple_pools(frame, path):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        " a" * 63,
        " ".join(generate_words(1, 20_000)),
    ]
    rows = [(None, "no id"), *enumerate(texts), *enumerate(texts[:8])]
    documents = frame(
        [(*row, 1, 2) for row in rows], f"{DOCUMENT_SCHEMA}, piece int, offset int"
    )
    packed_df = pack_documents(documents, path, capacity=32, pool_pieces=1_000)
    pieces = packed_df.collect()
    assert Counter(
        (*piece[:4], piece.ids_crc32) for piece in pieces
    ) == expected_pieces(path, rows, 32)
    assert max(get_sequence_lengths(pieces)) == 32
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )
    assert pack_documents(documents.limit(0), path).count() == 0


def test_rejects_unsupported_tokenizer(frame):
    with pytest.raises(ValueError):
        pack_documents(
            frame([], DOCUMENT_SCHEMA), queries.get_tokenizer_path("word_bpe_49k.json")
        )


def test_query_packs_within_one_sequence_of_the_lower_bound(spark, generated_dir, path):
    rows = (
        queries.read_table(spark, generated_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.packed_pieces(spark, generated_dir)
    pieces = result.collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(path, rows, 2048)
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
    assert get_final_plan(result).count("Exchange") == 1
