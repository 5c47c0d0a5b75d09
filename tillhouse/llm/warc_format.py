"""Serialize and parse WARC 1.1 records and Zstandard archives with an embedded dictionary.

An archive starts with a skippable frame that holds the dictionary, followed by one frame per
record, as specified in the IIPC's "Zstandard Compression for WARC Files". Each record can be
decompressed independently, while common boilerplate is shared through the dictionary.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 110 << 10
MIN_DICTIONARY_BYTES = 1 << 10
MIN_TRAINING_RECORDS = 16
COMPRESSION_LEVEL = 5
READ_STEP_BYTES = 16 << 10
_FRAME_HEADER = struct.Struct("<II")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def write_archive(
    file: BinaryIO, records: Iterator[bytes], file_bytes: int, training_bytes: int
) -> int:
    """Write records until the file reaches ``file_bytes`` or the input ends, and return the count.

    The dictionary is trained on roughly the first ``training_bytes`` of the file's own records.
    """
    training_records, size = [], 0
    for record in records:
        training_records.append(record)
        if (size := size + len(record)) >= training_bytes:
            break
    dictionary = _train_dictionary(training_records, size)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    file.write(
        _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )

    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True
    )
    num_written = 0
    for num_written, record in enumerate(chain(training_records, records), 1):
        file.write(compressor.compress(record))
        if num_written >= len(training_records) and file.tell() >= file_bytes:
            break
    return num_written


def read_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for record in _decompress_frames(memoryview(content)):
        header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        field_parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in field_parts}
        if not version.startswith("WARC/") or fields.get("content-length") != str(
            len(body) - 4
        ):
            raise ValueError(
                f"a frame holds something other than one record: {header[:80]!r}"
            )
        yield fields, body[:-4]


def _decompress_frames(content: memoryview) -> Iterator[bytes]:
    dictionary, offset = _read_embedded_dictionary(content)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while offset < len(content):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if offset == len(content):
                raise ValueError("the archive ends inside a record")
            chunk = content[offset : offset + READ_STEP_BYTES]
            parts.append(frame.decompress(chunk))
            offset += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def _train_dictionary(
    records: list[bytes], total_bytes: int
) -> zstandard.ZstdCompressionDict:
    # The trainer rejects too few samples but accepts duplicates, so repeat the records.
    samples = records * math.ceil(MIN_TRAINING_RECORDS / len(records))
    dict_size = min(max(total_bytes // 20, MIN_DICTIONARY_BYTES), DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        dict_size,
        [sample[: zstandard.BLOCKSIZE_MAX] for sample in samples],
        k=512,
        d=8,
        split_point=1.0,
        accel=4,
        level=COMPRESSION_LEVEL,
    )


def _read_embedded_dictionary(
    content: memoryview,
) -> tuple[zstandard.ZstdCompressionDict | None, int]:
    """Return the archive's dictionary, or None, and the offset of its first record."""
    magic, size = _FRAME_HEADER.unpack_from(content)
    if magic != DICTIONARY_MAGIC:
        return None, 0
    end = _FRAME_HEADER.size + size
    payload = bytes(content[_FRAME_HEADER.size : end])
    dict_data = (
        zstandard.decompress(payload)
        if payload.startswith(zstandard.FRAME_HEADER)
        else payload
    )
    return zstandard.ZstdCompressionDict(dict_data), end
