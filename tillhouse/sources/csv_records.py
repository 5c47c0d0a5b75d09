"""Parse CSV files into numbered records, and records into fields.

Fields are comma-separated. Double-quoted fields may contain commas, line breaks and doubled quotes,
and a backslash is an ordinary character. Spark's CSV reader is unsuitable here: it accepts stray
quotes, applies one header to all files, and reads a multiline file in a single task. Files are
therefore read as text and parsed with the regular expressions below.

Record boundaries follow the same rule at every file size: a quote opens a quoted field only at the
start of the field, and a line feed outside such quotes ends the record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_lookup
from tillhouse.scratch import materialize
from tillhouse.store import to_ddl

RECORD_COLUMNS = {"file_name": "string", "record_no": "bigint", "record_text": "string"}

# Files up to this size are parsed in one task each, without a shuffle. This doesn't affect results.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?>{_OPEN_QUOTED_FIELD_PATTERN}"|[^",\n]*+)'
_RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
# These also match fields with stray quotes, which invalidate a record but don't move its boundary.
_LENIENT_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"?+)?+[^,\n]*+'
_NEXT_RECORD_PATTERN = (
    rf"\G(?!\z)({_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+)\n?"
)
_UNCLOSED_QUOTE_PATTERN = (
    rf"\A(?:{_LENIENT_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
)

_RAW_FIELDS_SQL = rf"""CASE
    WHEN NOT contains(record_text, '"') AND NOT contains(record_text, '\n')
        THEN split(record_text, ',')
    WHEN record_text RLIKE r'\A{_RECORD_PATTERN}\z'
        THEN regexp_extract_all(concat(record_text, ','), r'\G({FIELD_PATTERN}),')
END"""
_UNQUOTE_FIELD_SQL = """CASE
    WHEN startswith(field, '"') THEN replace(substring(field, 2, length(field) - 2), '""', '"')
    WHEN field != '' THEN field
END"""

# SQL for the field count and field values of ``record_text``. Both are null if its quoting is
# malformed. An unquoted empty field is null; a quoted one is the empty string.
FIELD_COUNT_SQL = f"array_size({_RAW_FIELDS_SQL})"
FIELDS_SQL = f"transform({_RAW_FIELDS_SQL}, field -> {_UNQUOTE_FIELD_SQL})"

_BYTE_ORDER_MARK = "CAST(X'EFBBBF' AS string)"
_FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def read_record_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table that stores one CSV record per row."""
    return spark.read.schema(to_ddl(RECORD_COLUMNS)).parquet(path)


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the UTF-8 files in a flat directory as records, numbered per file from 0 (the header).

    Line endings are handled as in ``normalise_records``. Lines merged by malformed quoting or an
    unclosed quote become a single record with a null ``record_text``.
    """
    files = spark.read.text(paths, wholetext=True)
    records = _parse_small_files(
        files.filter(f"_metadata.file_size <= {whole_file_bytes}")
    )
    lines = spark.read.text(paths, lineSep="\n").filter(
        f"_metadata.file_size > {whole_file_bytes}"
    )
    if not lines.isEmpty():
        records = records.unionByName(_detect_line_ending(_parse_large_files(lines)))
    return _strip_line_ending(records)


def normalise_records(records: DataFrame) -> DataFrame:
    """Normalise records from a table to match how they would be read from CSV files.

    A byte order mark is stripped. If a header ends in a carriage return, the file is treated as
    CRLF and each record's trailing carriage return is stripped. In any other file, that character
    is part of the last value.
    """
    expr = f"IF(record_no = 0, {_strip_bom('record_text')}, record_text)"
    return _strip_line_ending(
        _detect_line_ending(records.withColumn("record_text", F.expr(expr)))
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Replace ``record_text`` with a parsed ``fields`` array."""
    return records.selectExpr("* EXCEPT (record_text)", f"{FIELDS_SQL} AS fields")


def _strip_bom(expr: str) -> str:
    return f"IF(startswith({expr}, {_BYTE_ORDER_MARK}), substring({expr}, 2), {expr})"


def _detect_line_ending(records: DataFrame) -> DataFrame:
    crlf_headers = records.filter(r"record_no = 0 AND endswith(record_text, '\r')")
    crlf_files = materialize(
        crlf_headers.selectExpr("file_name", "true AS is_crlf").distinct()
    )
    return join_lookup(records, crlf_files, ["file_name"], "left")


def _strip_line_ending(records: DataFrame) -> DataFrame:
    stripped = "left(record_text, length(record_text) - 1)"
    return records.selectExpr(
        "file_name",
        "CAST(record_no AS bigint) AS record_no",
        rf"IF(is_crlf AND endswith(record_text, '\r'), {stripped}, record_text) AS record_text",
    )


def _parse_small_files(files: DataFrame) -> DataFrame:
    content_expr = (
        rf"concat({_strip_bom('value')}, IF(endswith(value, '\n'), '', '\n')) AS value"
    )
    header_expr = f"regexp_extract(value, r'{_NEXT_RECORD_PATTERN}')"

    def nullify_malformed_multiline(expr: str) -> str:
        return rf"IF(NOT contains({expr}, '\n') OR {expr} RLIKE r'\A{_RECORD_PATTERN}\r?\z', {expr}, NULL)"

    return (
        files.selectExpr(_FILE_NAME_SQL, content_expr)
        .selectExpr(
            "*",
            rf"endswith({nullify_malformed_multiline(header_expr)}, '\r') AS is_crlf",
        )
        .selectExpr(
            "*",
            f"posexplode(regexp_extract_all(value, r'{_NEXT_RECORD_PATTERN}')) AS (no, text)",
        )
        .selectExpr(
            "file_name",
            "no AS record_no",
            f"{nullify_malformed_multiline('text')} AS record_text",
            "is_crlf",
        )
    )


def _parse_large_files(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records. A malformed multiline record gets a null ``record_text``."""
    numbered = materialize(_assign_record_numbers(lines))
    key_cols = ["file_name", "record_no"]
    single_line = numbered.filter("NOT starts_inside AND NOT ends_inside").select(
        *key_cols, "line"
    )

    # An unclosed quote consumes the rest of the file, so validate fragments before aggregating.
    fragments = numbered.filter("starts_inside OR ends_inside")
    balanced_line = (
        """concat(IF(starts_inside, '"', ''), line, IF(ends_inside, '"', ''))"""
    )
    is_valid = rf"every({balanced_line} RLIKE r'\A{_RECORD_PATTERN}\r?\z') AND NOT every(ends_inside)"
    record_validity = fragments.groupBy(*key_cols).agg(
        F.expr(f"{is_valid} AS is_sound")
    )
    sorted_lines = "sort_array(collect_list(IF(is_sound, struct(block, position, line), NULL))).line"
    multiline = (
        fragments.join(record_validity, key_cols)
        .groupBy(*key_cols)
        .agg(F.expr(rf"IF(every(is_sound), array_join({sorted_lines}, '\n'), NULL)"))
    )
    return single_line.union(multiline).toDF(*RECORD_COLUMNS)


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Assign each line a record number and flag whether it starts and ends inside quotes.

    Each file block is scanned independently for both possible initial states: 0 (outside quotes)
    and 1 (inside quotes). The same scan across blocks then resolves each one's actual initial state.
    """
    block_window = Window.partitionBy("file_name", "block").orderBy("position")
    line_transitions = lines.selectExpr(
        _FILE_NAME_SQL,
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line",
        f"int(value RLIKE r'{_UNCLOSED_QUOTE_PATTERN}') AS from_0",
        f"""int(concat('"', value) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}') AS from_1""",
    )
    line_states = _propagate_quote_state(line_transitions, block_window).withColumns(
        {
            f"ended_{state}": F.sum(1 - F.col(f"from_{state}")).over(block_window)
            for state in (0, 1)
        }
    )

    file_window = Window.partitionBy("file_name").orderBy("block")
    state_cols = "from_0", "from_1", "ended_0", "ended_1"
    completed_count = F.expr("IF(entry = 0, ended_0, ended_1)")
    block_transitions = line_states.groupBy("file_name", "block").agg(
        *[F.max_by(name, "position").alias(name) for name in state_cols]
    )
    block_states = (
        _propagate_quote_state(block_transitions, file_window)
        .withColumn("entry", F.lag("from_0", default=0).over(file_window))
        .select(
            "file_name",
            "block",
            "entry",
            (F.sum(completed_count).over(file_window) - completed_count).alias(
                "before"
            ),
        )
    )
    state = F.expr("IF(entry = 0, from_0, from_1)")
    return line_states.join(block_states, ["file_name", "block"]).select(
        "file_name",
        (F.col("before") + completed_count + state - 1).alias("record_no"),
        "block",
        "position",
        "line",
        (F.coalesce(F.lag(state).over(block_window), "entry") == 1).alias(
            "starts_inside"
        ),
        (state == 1).alias("ends_inside"),
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``from_0`` and ``from_1`` from per-row state transitions to cumulative ones.

    A transition preserves, toggles or sets the state. The current state is therefore the last one
    set (or the initial state if none was), inverted once for every toggle since.
    """
    toggle_count = F.count_if(F.expr("from_0 > from_1")).over(window)
    last_set = F.last(
        F.expr("IF(from_0 = from_1, from_0 + flips, NULL)"), ignorenulls=True
    )
    state_exprs = {
        f"from_{n}": F.expr(f"(coalesce(last_set, {n}) + flips) % 2") for n in (0, 1)
    }
    cumulative = transitions.withColumn("flips", toggle_count).withColumn(
        "last_set", last_set.over(window)
    )
    return cumulative.withColumns(state_exprs).drop("flips", "last_set")
