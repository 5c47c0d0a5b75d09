"""Validate and parse CSV files of the all-string source, mapping fields by each file's header.

Values are kept unchanged. Unknown columns are ignored; missing columns and empty fields become
empty strings, so no value is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_lookup
from tillhouse.sources.columns import TEXT_COLUMNS
from tillhouse.sources.csv_records import FIELD_COUNT_SQL, FIELDS_SQL, with_fields


def inspect_files(records: DataFrame) -> DataFrame:
    """Return each file's ``record_count``, column positions and any rejection reason (``refusal``).

    ``field_positions`` holds each sale column's zero-based index in the file, or -1 if missing.
    """
    record_counts = records.groupBy(
        "file_name",
        F.expr(f"{FIELD_COUNT_SQL} AS field_count"),
        F.expr("IF(record_no = 0, record_text, NULL) AS header"),
    ).agg(F.expr("count_if(record_no > 0) AS records"))
    files = record_counts.groupBy("file_name").agg(
        F.expr("sum(records) AS record_count"),
        F.expr("max(header) AS record_text"),
        F.expr("any(field_count IS NULL) AS has_broken_quoting"),
        F.expr("min(field_count) < max(field_count) AS is_ragged"),
    )
    with_headers = files.withColumn(
        "names", F.expr(f"transform({FIELDS_SQL}, name -> coalesce(name, ''))")
    )
    columns = ", ".join(f"'{name}'" for name in TEXT_COLUMNS)
    return with_headers.selectExpr(
        "file_name",
        "record_count",
        """CASE
            WHEN has_broken_quoting THEN 'broken quoting'
            WHEN names IS NULL OR names = array('') THEN 'no header'
            WHEN size(array_distinct(names)) < size(names) THEN 'repeated header name'
            WHEN is_ragged THEN 'field count differs from the header'
        END AS refusal""",
        f"transform(array({columns}), name -> CAST(array_position(names, name) - 1 AS int))"
        " AS field_positions",
    )


def accepted_rows(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the all-string rows, with ``file_name``, from the ``files`` that passed validation."""
    layouts = files.filter("refusal IS NULL").select("file_name", "field_positions")
    accepted = join_lookup(records.filter("record_no > 0"), layouts, ["file_name"])
    select_exprs = [
        f"coalesce(get(fields, field_positions[{index}]), '') AS {name}"
        for index, name in enumerate(TEXT_COLUMNS)
    ]
    return with_fields(accepted).selectExpr("file_name", *select_exprs)
