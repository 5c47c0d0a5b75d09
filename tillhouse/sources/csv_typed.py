"""Validate and parse CSV files of the typed source, mapping fields by position.

Values must match the declared types. The header is ignored. An unquoted empty field is null and
``""`` is the empty string. Integers must not have a decimal point, and decimals round half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import convert, parse_or_null, build_fast_path_pattern
from tillhouse.operators.lookup import join_lookup
from tillhouse.sources.columns import MANDATORY_COLUMNS, PARSED_COLUMNS, SALE_COLUMNS
from tillhouse.sources.csv_records import FIELD_PATTERN, with_fields
from tillhouse.sources.faults import validation_errors_sql

_FIELD_EXPRS = {
    name: f"fields[{position}]" for position, name in enumerate(SALE_COLUMNS)
}


def find_record_errors(records: DataFrame) -> DataFrame:
    """Return one row per validation error, so that a rejected file can be fixed in one pass.

    A 'layout' error (malformed quoting, or a field count other than 50) has no column and skips
    the record's remaining checks. 'null' is a missing mandatory value, and 'malformed' is a number
    or date that is unparseable or too large.
    """
    suspect_records = with_fields(records.filter(_suspect_record_sql()))
    return suspect_records.selectExpr(
        "file_name", "record_no", f"inline({_record_errors_sql()})"
    )


def inspect_files(records: DataFrame) -> DataFrame:
    """Return each file's ``record_count`` and, as ``refusal``, its first error if it has one."""
    flagged = records.selectExpr("*", f"{_suspect_record_sql()} AS is_suspect")
    parsed = with_fields(
        flagged.withColumn("record_text", F.expr("IF(is_suspect, record_text, '')"))
    )
    reason_expr = "concat_ws(' ', first_bad.at.fault, first_bad.at.column_name)"
    return (
        parsed.selectExpr(
            "*", f"IF(is_suspect, get({_record_errors_sql()}, 0), NULL) AS at"
        )
        .groupBy("file_name", "at")
        .agg(
            F.expr("count_if(record_no > 0) AS records"),
            F.expr("min(record_no) AS record_no"),
        )
        .groupBy("file_name")
        .agg(
            F.expr("sum(records) AS record_count"),
            F.expr("min(IF(at IS NULL, NULL, struct(record_no, at))) AS first_bad"),
        )
        .selectExpr(
            "file_name",
            "record_count",
            f"concat('record ', first_bad.record_no, ': ', {reason_expr}) AS refusal",
        )
    )


def accepted_rows(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the typed rows, with ``file_name``, from the ``files`` that passed validation."""
    rejected = files.filter("refusal IS NOT NULL").select("file_name")
    accepted = join_lookup(
        records.filter("record_no > 0"), rejected, ["file_name"], "left_anti"
    )
    select_exprs = [
        f"{convert(field, PARSED_COLUMNS[name]) if name in PARSED_COLUMNS else field} AS {name}"
        for name, field in _FIELD_EXPRS.items()
    ]
    return with_fields(accepted).selectExpr("file_name", *select_exprs)


def _suspect_record_sql() -> str:
    """Build a SQL pre-filter that matches every invalid record.

    It excludes most valid records without splitting them into fields.
    """
    patterns = []
    for name, sql_type in SALE_COLUMNS.items():
        if name in PARSED_COLUMNS:
            value_pattern = build_fast_path_pattern(sql_type, round_integers=False)
            patterns.append(f'(?>{value_pattern}|"{value_pattern}")')
        else:
            not_empty = "(?=[^,])" if name in MANDATORY_COLUMNS else ""
            patterns.append(not_empty + FIELD_PATTERN)
    is_fast_path = rf"record_text RLIKE r'\A{','.join(patterns)}\z'"
    # A header with null text is also flagged: its malformed quoting has consumed subsequent lines.
    return f"record_text IS NULL OR (record_no > 0 AND NOT {is_fast_path})"


def _record_errors_sql() -> str:
    rules = {
        name: {"null": f"{_FIELD_EXPRS[name]} IS NULL"} for name in MANDATORY_COLUMNS
    }
    for name, sql_type in PARSED_COLUMNS.items():
        parse_expr = parse_or_null(_FIELD_EXPRS[name], sql_type, round_integers=False)
        rules[name]["malformed"] = f"{parse_expr} IS NULL"
    layout_error = (
        "array(struct(CAST(NULL AS string) AS column_name, 'layout' AS fault))"
    )
    return f"IF(array_size(fields) = {len(SALE_COLUMNS)}, {validation_errors_sql(rules)}, {layout_error})"
