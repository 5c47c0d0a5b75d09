"""Tests for loading CSV files from disk. The corrupt files are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tests.comparison import assert_same_rows, sql_rows
from tests.samples import (
    HEADER,
    files_to_records,
    format_csv_line,
    make_csv_sale,
    make_sale,
    make_typed_sale,
    write_files,
)
from tillhouse.audits import queries as audits
from tillhouse.session import session_settings
from tillhouse.sources import csv_loads
from tillhouse.sources.columns import MANDATORY_COLUMNS, SALE_COLUMNS
from tillhouse.sources.csv_loads import TEXT_LOAD, TYPED_LOAD
from tillhouse.sources.csv_records import (
    RECORD_COLUMNS,
    WHOLE_FILE_BYTES,
    read_records,
    with_fields,
)
from tillhouse.sources.csv_typed import find_record_errors
from tillhouse.store import to_ddl

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a,b",
    '"',
    '""',
    '",\n"',
    "\n",
    "two\n\nlines",
    "\\",
    '\\"',
    "🐕",
    "#x",
]
# Split even small files into many input partitions.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def get_rejection_reasons(store, load) -> dict:
    return {row.file_name: row.refusal for row in store.read(load.file_list).collect()}


def parse_fields_strictly(record: str) -> list[str | None] | None:
    """Parse a record's fields with a reference state machine. Return None for malformed quoting."""
    fields, state = [None], "start"
    for char in record:
        if char == "," and state != "quoted":
            fields.append(None)
            state = "start"
        elif char == '"' and state == "start":
            fields[-1], state = "", "quoted"
        elif char == '"' and state == "quoted":
            state = "closed"
        elif state == "quoted" or (char == '"' and state == "closed"):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char in '"\n' or state == "closed":
            return None
        else:
            fields[-1], state = (fields[-1] or "") + char, "plain"
    return None if state == "quoted" else fields


def test_field_parsing_matches_strict_parser_for_all_short_records(frame):
    texts = [
        "".join(chars) for size in range(8) for chars in product('\\,"\n', repeat=size)
    ]
    parsed_df = with_fields(
        frame([(text, text) for text in texts], "text string, record_text string")
    )
    assert dict(parsed_df.collect()) == {
        text: parse_fields_strictly(text) for text in texts
    }


def test_reports_null_errors_only_for_mandatory_columns(frame):
    rows = [(name, 1, make_csv_sale(**{name: None})) for name in SALE_COLUMNS]
    errors_df = find_record_errors(frame(rows, to_ddl(RECORD_COLUMNS)))
    assert_same_rows(
        errors_df.collect(), [(name, 1, name, "null") for name in MANDATORY_COLUMNS]
    )


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
def test_csv_fields_round_trip(spark, tmp_path, whole_file_bytes):
    rng = random.Random(1)
    rows = [
        [f"{record_no},", *rng.choices(EDGE_CASE_TEXTS, k=4)]
        for record_no in range(300)
    ]
    rows[150][1] = "longer than a block\n" * 100
    lines = [format_csv_line(row) for row in rows]
    contents = {
        "unix (1) [a].csv": "\n".join(lines) + "\n",
        "windows 50%+.csv": "\ufeff" + "\r\n".join(lines) + "\r\n",
        "no last break.csv": "\n".join(lines),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())

    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        actual = with_fields(
            read_records(spark, str(tmp_path), whole_file_bytes)
        ).collect()
    expected = [
        (name, record_no, [field or None for field in row])
        for name in contents
        for record_no, row in enumerate(rows)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
@pytest.mark.parametrize("load", [TYPED_LOAD, TEXT_LOAD], ids=lambda load: load.source)
def test_rejects_only_files_with_malformed_quoting(
    spark, tmp_path, load, whole_file_bytes
):
    valid_record = make_csv_sale(product_description="two\nlines")
    files = {
        "good.csv": [HEADER, valid_record, valid_record],
        "unclosed.csv": [HEADER, valid_record, '"' + make_csv_sale(), make_csv_sale()],
        "stray.csv": [HEADER, make_csv_sale() + '"', valid_record],
        "after the quote.csv": [HEADER, valid_record.replace('lines"', 'lines"!')],
    }
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        records_df = read_records(spark, write_files(tmp_path, files), whole_file_bytes)
        validation_results = load.inspect_files(records_df).collect()
    assert {row.file_name: row.refusal is None for row in validation_results} == {
        name: name == "good.csv" for name in files
    }


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
def test_misquoted_header_does_not_silently_drop_records(
    spark, tmp_path, whole_file_bytes
):
    headers = {"open.csv": '"id,name', "stray.csv": 'id",name'}
    lines = [
        make_csv_sale(),
        make_csv_sale(product_description="two\nlines"),
        make_csv_sale(),
    ]
    input_dir = write_files(
        tmp_path, {name: [header, *lines] for name, header in headers.items()}
    )
    validation_results = TYPED_LOAD.inspect_files(
        read_records(spark, input_dir, whole_file_bytes)
    ).collect()
    assert_same_rows(
        validation_results,
        [("open.csv", 2, "record 0: layout"), ("stray.csv", 3, None)],
    )


def split_into_records(content: str) -> list[str | None]:
    """Split file content into CSV records with a reference state machine."""
    raw_records, state = [""], "start"
    for char in content.removesuffix("\n") + "\n":
        if state != "quoted" and char in ",\n":
            state = "start"
        elif char == '"':
            state = {"quoted": "closed", "plain": "plain"}.get(state, "quoted")
        elif state != "quoted":
            state = "plain"
        raw_records[-1:] = (
            [raw_records[-1], ""]
            if (char, state) == ("\n", "start")
            else [raw_records[-1] + char]
        )
    records = [
        (
            None
            if "\n" in text and parse_fields_strictly(text.removesuffix("\r")) is None
            else text
        )
        for text in (raw_records if state == "quoted" else raw_records[:-1])
    ]
    line_suffix = "\r" if (records[0] or "").endswith("\r") else ""
    return [text and text.removesuffix(line_suffix) for text in records]


@pytest.mark.parametrize(
    "whole_file_bytes, block", [(WHOLE_FILE_BYTES, 999), (0, 999), (0, 37)]
)
def test_record_splitting_is_independent_of_partition_size(
    spark, tmp_path, whole_file_bytes, block
):
    rng, expected = random.Random(2), []
    for name in map(str, range(30)):
        tokens = ['"', '""', ",", "\n", "\r\n", "a", ',"a\n\nb",']
        content = "".join(rng.choices(tokens, k=rng.randint(1, 70)))
        (tmp_path / name).write_bytes(content.encode())
        expected += [
            (name, *record) for record in enumerate(split_into_records(content))
        ]
    with session_settings(
        spark,
        SMALL_PARTITION_SETTINGS | {"spark.sql.files.maxPartitionBytes": str(block)},
    ):
        assert_same_rows(
            read_records(spark, str(tmp_path), whole_file_bytes).collect(), expected
        )


def test_accepts_large_file_with_stray_quote_in_header(spark, tmp_path):
    lines = ['size 12"', *[make_csv_sale(product_description="x" * 20_000)] * 1800]
    records_df = read_records(spark, write_files(tmp_path, {"large.csv": lines}))
    assert (tmp_path / "large.csv").stat().st_size > WHOLE_FILE_BYTES
    assert TYPED_LOAD.inspect_files(records_df).collect() == [("large.csv", 1800, None)]


def test_audits_and_loads_reject_same_files(spark, make_data, tmp_path):
    quoted_record = make_csv_sale(supplier_country="a,b")
    empty_field_record = make_csv_sale(supplier_country=None)
    files = {
        "crlf quoted": [f"{HEADER}\r", f"{quoted_record}\r"],
        "crlf empty": [f"{HEADER}\r", f"{empty_field_record}\r"],
        "lf quoted": [HEADER, f"{quoted_record}\r"],
        "lf empty": [HEADER, f"{empty_field_record}\r"],
        "marked": ["\ufeff" + HEADER.replace("id", '"id"', 1), quoted_record],
    }
    data_dir = make_data(
        csv_typed=files_to_records(files), csv_text=files_to_records(files)
    )
    records_df = read_records(spark, write_files(tmp_path, files))
    validation_results = csv_loads.validate_files(
        {"typed": records_df, "text": records_df}
    ).collect()
    assert_same_rows(
        audits.csv_file_verdicts(spark, data_dir).collect(), validation_results
    )
    assert_same_rows(sql_rows(data_dir, "audits/csv_file_verdicts"), validation_results)
    rejected_files = {
        (row.source, row.file_name) for row in validation_results if row.refusal
    }
    assert rejected_files == {
        ("typed", "crlf empty"),
        ("typed", "lf quoted"),
        ("text", "lf quoted"),
    }
    files_with_errors = {
        row.file_name for row in audits.csv_typed_faults(spark, data_dir).collect()
    }
    assert files_with_errors == {"crlf empty", "lf quoted"}


def test_typed_load_maps_columns_by_position_and_rejects_invalid_files(
    store, tmp_path, caplog
):
    edge_case_record = make_csv_sale(
        id=" +07 ", product_price="1.005", sale_date="02/29/2024", store_state=None
    )
    files = {
        "good.csv": [
            "any,labels",
            edge_case_record.replace(",store_city,", ',"",'),
            make_csv_sale(),
            make_csv_sale(),
        ],
        "null.csv": [HEADER, make_csv_sale(), make_csv_sale(store_name=None)],
        "point.csv": [HEADER, make_csv_sale(sale_quantity="2.0"), "1,2"],
        "large.csv": [HEADER, make_csv_sale(customer_age=2**31)],
        "short.csv": [HEADER, make_csv_sale(), "1,2"],
    }
    loaded_df = TYPED_LOAD.run(store, write_files(tmp_path / "in", files))

    expected_sale = make_typed_sale(store_state=None, store_city="")
    expected_sale.update(
        id=7, product_price=Decimal("1.01"), sale_date=date(2024, 2, 29)
    )
    expected_rows = [expected_sale, make_typed_sale(), make_typed_sale()]
    assert_same_rows(
        loaded_df.collect(), [("good.csv", *row.values()) for row in expected_rows]
    )
    assert get_rejection_reasons(store, TYPED_LOAD) == {
        "good.csv": None,
        "null.csv": "record 2: null store_name",
        "point.csv": "record 1: malformed sale_quantity",
        "large.csv": "record 1: malformed customer_age",
        "short.csv": "record 2: layout",
    }
    assert "refused null.csv" in caplog.text


def test_text_load_maps_columns_by_file_header(store, tmp_path):
    files = {
        "whole.csv": [HEADER, make_csv_sale(id=" not a number ")],
        "partial.csv": ['"store_name",till,id', '" North ",7,'],
        "doubled.csv": ["id,id", "1,2"],
        "ragged.csv": ["id,till", "1,2", "1"],
        "headless.csv": ["", "1"],
    }
    loaded_df = TEXT_LOAD.run(store, write_files(tmp_path / "in", files))

    partial_row = dict.fromkeys(make_sale(), "") | {"store_name": " North "}
    assert_same_rows(
        loaded_df.collect(),
        [
            ("whole.csv", *make_sale(id=" not a number ").values()),
            ("partial.csv", *partial_row.values()),
        ],
    )
    assert get_rejection_reasons(store, TEXT_LOAD) == {
        "whole.csv": None,
        "partial.csv": None,
        "doubled.csv": "repeated header name",
        "ragged.csv": "field count differs from the header",
        "headless.csv": "no header",
    }


def test_reload_overwrites_previous_load_and_reconciliation_reports_missing_rows(
    store, tmp_path
):
    files = {
        "full.csv": [
            HEADER,
            make_csv_sale(),
            make_csv_sale(product_description="two\nlines"),
        ],
        "refused.csv": [HEADER, make_csv_sale(), "1"],
        "header.csv": [HEADER],
    }
    typed_dir = write_files(tmp_path / "typed", files)
    empty_dir = write_files(tmp_path / "text", {})
    csv_loads.load_sources(store, typed_dir, typed_dir)
    csv_loads.load_sources(store, typed_dir, empty_dir)
    assert_same_rows(
        csv_loads.reconcile_load_counts(store, records_per_file=2).collect(),
        [
            ("typed", "full.csv", 2, 2, 2, True),
            ("typed", "refused.csv", 2, 0, 2, False),
            ("typed", "header.csv", 0, 0, 2, False),
            ("typed", None, 4, 2, 6, False),
        ],
    )
