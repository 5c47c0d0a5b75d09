"""Build SQL expressions that report a row's validation errors by column."""

from __future__ import annotations

from collections.abc import Mapping

from tillhouse.functions.parsing import (
    is_number,
    parse_or_null,
    build_fast_path_pattern,
)
from tillhouse.sources.columns import MANDATORY_COLUMNS, PARSED_COLUMNS

# Maps column name -> error type -> SQL condition. Only the first match per column is reported.
ValidationRules = Mapping[str, Mapping[str, str]]

_IS_COMPLETE_SQL = " AND ".join(f"{name} IS NOT NULL" for name in MANDATORY_COLUMNS)


def validation_errors_sql(rules: ValidationRules) -> str:
    """Build SQL for an array with one (``column_name``, ``fault``) per invalid column, in order."""
    error_exprs = []
    for column, conditions in rules.items():
        cases = " ".join(
            f"WHEN {expr} THEN '{error}'" for error, expr in conditions.items()
        )
        error_exprs.append(
            f"struct('{column}' AS column_name, CASE {cases} END AS fault)"
        )
    return (
        f"filter(array({', '.join(error_exprs)}), verdict -> verdict.fault IS NOT NULL)"
    )


def typed_sale_errors_sql() -> str:
    """Build SQL for a typed sale's validation errors. Only mandatory-column 'null' checks apply."""
    return f"IF({_IS_COMPLETE_SQL}, array(), {validation_errors_sql(_null_rules())})"


def text_sale_errors_sql() -> str:
    """Build SQL for an all-string sale's validation errors.

    In addition to 'null', it reports 'overflow' for a well-formed number that doesn't fit its type,
    and 'malformed' for any other unparseable number or date.
    """
    rules = _null_rules()
    for name, sql_type in PARSED_COLUMNS.items():
        parse_failed = f"{parse_or_null(name, sql_type)} IS NULL"
        if sql_type == "date":
            rules[name]["malformed"] = parse_failed
        else:
            rules[name].update(
                malformed=f"NOT {is_number(name)}", overflow=parse_failed
            )
    patterns = ";".join(
        build_fast_path_pattern(sql_type) for sql_type in PARSED_COLUMNS.values()
    )
    is_fast_path = (
        rf"concat_ws(';', {', '.join(PARSED_COLUMNS)}) RLIKE r'\A{patterns}\z'"
    )
    return f"IF({_IS_COMPLETE_SQL} AND {is_fast_path}, array(), {validation_errors_sql(rules)})"


def _null_rules() -> dict[str, dict[str, str]]:
    return {name: {"null": f"{name} IS NULL"} for name in MANDATORY_COLUMNS}
