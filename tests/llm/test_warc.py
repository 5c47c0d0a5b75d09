"""Tests for WARC reads and writes. Pages are synthetic, and some archives are deliberately corrupt."""

from __future__ import annotations

import io
import struct
from collections import Counter

import pytest
import zstandard

from tests.llm.helpers import assert_leading_columns_match_sql, generate_words
from tillhouse.llm import queries
from tillhouse.llm.warc import ArchiveLayout, read_archives, write_archives
from tillhouse.llm.warc_format import read_archive, serialize_record, write_archive
from tillhouse.plain_sql import statement

PAGE_SCHEMA = "page_id long, url string, html string"
BOILERPLATE = " ".join(generate_words(0, 200))
RECORDS = [
    serialize_record(
        {"WARC-Type": "resource"}, f"{BOILERPLATE} {generate_words(n, 20)}".encode()
    )
    for n in range(1, 400)
]


def build_archive(records: list[bytes]) -> bytes:
    buffer = io.BytesIO()
    assert write_archive(buffer, iter(records), 1 << 30, 100_000) == len(records)
    return buffer.getvalue()


def test_archive_has_shared_dictionary_followed_by_one_frame_per_record():
    content = build_archive(RECORDS)
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()
    remaining = content[8 + size :]
    for record in RECORDS:
        assert zstandard.get_frame_parameters(remaining).dict_id == dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        assert decompressor.decompress(remaining) == record
        remaining = decompressor.unused_data
    assert not remaining
    assert len(content) < sum(len(zstandard.compress(record)) for record in RECORDS) / 3


def test_truncated_archive_raises():
    with pytest.raises(ValueError):
        list(read_archive(build_archive(RECORDS[:1])[:-3]))


def test_edge_case_pages_round_trip_across_multiple_files(
    spark, frame, tmp_path, as_if_large
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00"
    cases = [
        (None, "http://a/", large_html, "revisit"),
        (1, "http://b/", large_html, "revisit"),
        (1, "http://b/", large_html, "revisit"),
        (2, "http://c/", large_html, "response"),
        (3, "http://d/", small_html, "response"),
        (4, "http://d/", small_html, "response"),
        (5, None, None, "response"),
        (6, "http://e/\r\nWARC-Type: é", warc_like_html, "response"),
        (0, "http://f/", " ".join(generate_words(1, 300_000)), "response"),
    ]
    pages_df = frame(
        [(*case[:3], 1, 2) for case in cases], f"{PAGE_SCHEMA}, payload int, digest int"
    )
    output_dir = str(tmp_path / "web pages")
    single_record_layout = ArchiveLayout(file_bytes=1, training_bytes=1)
    archives = write_archives(pages_df, output_dir, single_record_layout).collect()
    assert len(archives) == sum(archive.n_records for archive in archives) == len(cases)
    (tmp_path / "web pages" / f"_{archives[0].file}.attempt-99").write_bytes(
        b"a lost attempt"
    )

    records = read_archives(spark, output_dir).collect()
    payloads = {record.record_id: record.payload for record in records}
    assert Counter(
        (
            record.page_id,
            payloads[record.refers_to_record or record.record_id],
            record.record_type,
        )
        for record in records
    ) == Counter(
        (page_id, (html or "").encode(), record_type)
        for page_id, _, html, record_type in cases
    )
    assert {"about:blank", "http://e/%0D%0AWARC-Type:%20%C3%A9"} < {
        record.url for record in records
    }
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_query_matches_sql(spark, generated_dir):
    result_df = queries.archived_pages(spark, generated_dir)
    assert_leading_columns_match_sql(
        result_df, statement("llm/archived_pages"), generated_dir, "pages"
    )


@pytest.mark.parametrize("n_pages", [0, 60])
def test_query_matches_sql_with_duplicate_payloads_and_rows(
    spark, frame, tmp_path, n_pages
):
    html_values = [BOILERPLATE, None, "short", BOILERPLATE + "!"]
    rows = [(n, f"http://a/{n}", html_values[n % 4]) for n in range(n_pages)] * 2
    frame(rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert_leading_columns_match_sql(
        result_df, statement("llm/archived_pages"), str(tmp_path), "pages"
    )
