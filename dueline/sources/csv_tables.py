"""CSV I/O for large tables: Spark's built-in writer, and a reader that splits a file of any size across tasks.

Spark's CSV reader processes each multiline file in a single task and silently accepts malformed
data, so exports are read as text lines instead. Each line is a state transition: whether it ends
inside a quoted field depends only on whether it started inside one. Transitions compose, so each chunk
of lines is scanned for both start states, and per-chunk summaries then resolve the actual state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from dueline.operators.relational import with_columns, union_by_name, aggregate_by
from dueline.operators.slices import over_preceding_rows
from dueline.sources.workspace import materialize

# Quotes are escaped by doubling. The line separator is explicit because Spark would infer it from
# the first line break in the file, which may be inside a quoted header.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

LINES_PER_CHUNK = 1 << 16

# Up to this many input rows, a job's output still opens in a spreadsheet and is left uncompressed.
MOST_ROWS_FOR_PLAIN_TEXT = 250_000

# A line's source position. The low 33 bits of monotonically_increasing_id() are the row index within a partition.
_SOURCE_POSITION = {
    "source_file": "_metadata.file_path",
    "source_offset": f"_metadata.file_block_start + (monotonically_increasing_id() & {(1 << 33) - 1})",
}
_CHUNK_KEY = ["source_file", "chunk"]
# Whether a line or chunk starts inside a quoted field.
_START_STATES = (0, 1)

# A quote is special only at the start of a field. Anything after the closing quote is literal text.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'


def needs_compression(inputs: Iterable[DataFrame]) -> bool:
    """Return whether to gzip the CSV tables derived from these inputs. Uncompressed, they can be 100 times as large."""
    return (
        union_by_name(rows.selectExpr("1 AS one") for rows in inputs).count()
        > MOST_ROWS_FOR_PLAIN_TEXT
    )


def write_csv(
    rows: DataFrame, path: str, *partition_by: str, compress: bool = False
) -> None:
    """Overwrite the folder with CSV part files, gzipped if ``compress``. File name order preserves the sort order."""
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer = writer.option("compression", "gzip") if compress else writer
    writer.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )


def read_written_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    return spark.read.csv(path, schema=schema, multiLine=True, **CSV_OPTIONS)


def read_export(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Read a CSV file, or a folder of part files with identical headers, by the rules of ``decoding.iter_csv_rows``.

    Returns the headers and the records, whose fields are named ``field_0``, ``field_1`` and so on.
    ``source_file`` and ``source_offset`` give each record's position. Empty and missing fields are null.
    Invalid UTF-8, an unclosed quote or a record longer than its header raises an error that names the file.
    """
    lines = materialize(_scan_chunks(spark.read.text(path, lineSep="\n")), "lines")
    chunks = materialize(_resolve_chunk_boundaries(lines), "chunks")
    if (
        parse_error := aggregate_by(
            chunks.dropna(subset="fault"), [], first="min(struct(fault, source_file))"
        )
        .first()
        .first
    ):
        raise ValueError(
            f"{parse_error.source_file} is unreadable: {parse_error.fault}"
        )
    records = _split_fields(_assemble_records(lines.join(chunks, _CHUNK_KEY)))
    # Two distinct headers are enough to detect a mismatch.
    header_rows = records.filter("is_header").select("fields").distinct().take(2)
    if len(header_rows) != 1:
        raise ValueError(
            f"the parts of {path} have different headers"
            if header_rows
            else f"{path} has no header"
        )
    headers = header_rows[0].fields
    error_message_expr = "source_file || ' is unreadable: record longer than header'"
    validated = records.filter(
        f"NOT is_header AND assert_true(size(fields) <= {len(headers)}, {error_message_expr}) IS NULL"
    )
    return headers, validated.selectExpr(
        *(
            f"nullif(get(fields, {index}), '') AS field_{index}"
            for index in range(len(headers))
        ),
        "substring_index(source_file, '/', -1) AS source_file",
        "source_offset",
    )


def _scan_chunks(lines: DataFrame) -> DataFrame:
    """For both chunk start states, compute each line's start and end quote state and the previous record's end offset."""

    def ends_in_quotes(column: str) -> str:
        return (
            rf"int({column} NOT RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z')"
        )

    lines = with_columns(
        lines,
        **_SOURCE_POSITION,
        has_quote="""contains(value, '"')""",
        reopened="""concat('"', value)""",
    )
    lines = with_columns(
        lines,
        chunk=f"source_offset DIV {LINES_PER_CHUNK}",
        open_0=f"IF(has_quote, {ends_in_quotes('value')}, 0)",
        open_1=f"IF(has_quote, {ends_in_quotes('reopened')}, 1)",
    ).drop("has_quote", "reopened")
    lines = _compose_transitions(lines, _CHUNK_KEY, "source_offset")
    preceding_window = over_preceding_rows(_CHUNK_KEY, ["source_offset"])
    end_offsets = {
        f"end_{state}": rf"IF(open_{state} = 0 AND value NOT IN ('', '\r'), source_offset, NULL)"
        for state in _START_STATES
    }
    return with_columns(
        with_columns(lines, **end_offsets),
        **{f"last_{name}": f"max({name}) {preceding_window}" for name in end_offsets},
    )


def _resolve_chunk_boundaries(lines: DataFrame) -> DataFrame:
    """Return each chunk's actual start state, the end offset of the preceding record, and any parse error."""
    chunks = aggregate_by(
        lines,
        _CHUNK_KEY,
        is_valid="every(is_valid_utf8(value))",
        **{
            f"open_{state}": f"max_by(open_{state}, source_offset)"
            for state in _START_STATES
        },
        **{f"end_{state}": f"max(end_{state})" for state in _START_STATES},
    )
    is_last = "lead(chunk) OVER (PARTITION BY source_file ORDER BY chunk) IS NULL"
    return _compose_transitions(chunks, ["source_file"], "chunk").selectExpr(
        *_CHUNK_KEY,
        "was_open_0 = 1 AS begins_inside",
        f"max(IF(was_open_0 = 1, end_1, end_0)) {over_preceding_rows(['source_file'], ['chunk'])} AS end_before",
        f"CASE WHEN NOT is_valid THEN 'invalid UTF-8' WHEN open_0 = 1 AND {is_last} THEN 'unclosed quote' END AS fault",
    )


def _compose_transitions(
    transitions: DataFrame, partition_by: list[str], order: str
) -> DataFrame:
    """Compose the per-row transitions ``open_0`` and ``open_1`` into cumulative states; ``was_*`` is the prior state.

    A transition preserves, flips or resets the state, so only the flips since the last reset matter.
    """
    window = f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order})"
    transitions = with_columns(transitions, flips=f"count_if(open_0 > open_1) {window}")
    transitions = with_columns(
        transitions,
        fixed=f"last(IF(open_0 = open_1, open_0 + flips, NULL), true) {window}",
    )
    transitions = with_columns(
        transitions,
        **{
            f"open_{state}": f"(coalesce(fixed, {state}) + flips) % 2"
            for state in _START_STATES
        },
    )
    previous_states = {
        f"was_open_{state}": f"lag(open_{state}, 1, {state}) {window}"
        for state in _START_STATES
    }
    return with_columns(transitions, **previous_states).drop("flips", "fixed")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble the text of each non-blank record. Only the lines of multiline records are shuffled."""
    state_columns = ("was_open", "open", "last_end")
    lines = with_columns(
        lines,
        **{name: f"IF(begins_inside, {name}_1, {name}_0)" for name in state_columns},
    )
    lines = with_columns(lines, follows="coalesce(last_end, end_before)")
    multiline_records = aggregate_by(
        lines.filter("was_open + open > 0"),
        ["source_file", "follows"],
        source_offset="min(source_offset)",
        value=r"array_join(sort_array(collect_list((source_offset, value))).value, '\n')",
    )
    records = union_by_name(
        [
            lines.filter(r"was_open + open = 0 AND value NOT IN ('', '\r')").select(
                *multiline_records.columns
            ),
            multiline_records,
        ]
    )
    without_cr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return records.selectExpr(
        *_SOURCE_POSITION, "follows IS NULL AS is_header", f"{without_cr} AS value"
    )


def _split_fields(records: DataFrame) -> DataFrame:
    field_pattern = lit(rf',(?:"({_QUOTED_TEXT_PATTERN})")?+([^,]*+)')
    quoted_parts, plain_parts = (
        regexp_extract_all(concat(lit(","), "value"), field_pattern, group)
        for group in (1, 2)
    )
    unescaped = zip_with(
        quoted_parts,
        plain_parts,
        lambda quoted, plain: concat(replace(quoted, lit('""'), lit('"')), plain),
    )
    fields = when(col("value").contains('"'), unescaped).otherwise(split("value", ","))
    # The generator blocks predicate pushdown, so each record is split only once.
    return records.select(
        *_SOURCE_POSITION, "is_header", explode(array(fields)).alias("fields")
    )
