"""Test data builders. All people, addresses and products are fictional."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.columns import SALE_COLUMNS, TEXT_COLUMNS
from tillhouse.sources.csv_records import RECORD_COLUMNS
from tillhouse.sources.feed import FEED_COLUMNS

TABLE_COLUMNS = {
    "shop_typed": SALE_COLUMNS,
    "shop_text": TEXT_COLUMNS,
    "shop_feed": FEED_COLUMNS,
    "csv_typed": RECORD_COLUMNS,
    "csv_text": RECORD_COLUMNS,
}
HEADER = ",".join(SALE_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULTS = {
    "int": "1",
    "bigint": "1",
    "decimal(10,2)": "4.00",
    "decimal(18,2)": "10.00",
    "date": "1/15/2022",
}


def make_sale(**overrides) -> dict:
    """Build a sale row with string values. Text columns default to their column name."""
    assert set(overrides) <= set(SALE_COLUMNS)
    defaults = {
        name: _DEFAULTS.get(sql_type, name) for name, sql_type in SALE_COLUMNS.items()
    }
    return defaults | {
        name: None if value is None else str(value) for name, value in overrides.items()
    }


def make_typed_sale(**overrides) -> dict:
    """Build a ``make_sale`` row with values parsed to match the typed source schema."""
    return {
        name: _parse_value(text, SALE_COLUMNS[name])
        for name, text in make_sale(**overrides).items()
    }


def make_message(
    message_id: int, sent_at: str = "2024-01-10 12:00", **overrides
) -> dict:
    """Build a feed message. ``sent_at`` is interpreted as UTC."""
    timestamp = datetime.fromisoformat(sent_at).replace(tzinfo=timezone.utc)
    return {"message_id": message_id, "sent_at": timestamp, **make_sale(**overrides)}


def format_csv_line(fields: Iterable[str | None]) -> str:
    """Format fields as one CSV record with minimal quoting."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(fields)
    return buffer.getvalue()[:-1]


def make_csv_sale(**overrides) -> str:
    return format_csv_line(make_sale(**overrides).values())


def files_to_records(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Flatten a mapping of file names to CSV records into record table rows."""
    return [
        {"file_name": name, "record_no": record_no, "record_text": text}
        for name, records in files.items()
        for record_no, text in enumerate(records)
    ]


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, records in files.items():
        (folder / name).write_bytes("".join(f"{text}\n" for text in records).encode())
    return str(folder)


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[sql_type]
            for name, sql_type in TABLE_COLUMNS[table].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    assert set(tables) <= set(TABLE_COLUMNS)
    for table in TABLE_COLUMNS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def _parse_value(text: str | None, sql_type: str):
    if text is None or sql_type == "string":
        return text
    if sql_type == "date":
        return datetime.strptime(text, "%m/%d/%Y").date()
    return Decimal(text) if sql_type.startswith("decimal") else int(text)
