"""Parse delivered CSV lines into typed rows, and reject invalid lines with a reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions import csv_fields
from skyherald.functions.literals import text
from skyherald.operators.ids import number_rows
from skyherald.sources.delivered_files import ROUTES, FileLayout
from skyherald.sources.scratch import materialize

REJECTION_COLUMNS = ["line_id", "file_name", "line", "reason"]


@dataclass(frozen=True)
class ParsedFile:
    """All lines of one file, each with its typed fields and its validation error, if any."""

    layout: FileLayout
    lines: DataFrame

    def accepted(self) -> DataFrame:
        """Return the valid rows, deduplicated by id, keeping the first occurrence."""
        valid_lines = self.lines.filter("reason IS NULL")
        if not self.layout.brings_ids:
            return valid_lines.selectExpr("position AS id", *self.layout.fields)
        row_number_expr = "row_number() OVER (PARTITION BY id ORDER BY line_id) AS turn"
        return (
            valid_lines.selectExpr("*", row_number_expr)
            .filter("turn = 1")
            .selectExpr(*self.layout.fields)
        )

    def table(self) -> DataFrame:
        """Return the rows to store: all accepted rows except routes with a missing airport."""
        return (
            clean_routes(self.accepted()) if self.layout == ROUTES else self.accepted()
        )

    def rejected(self) -> DataFrame:
        """Return the invalid and duplicate lines, unchanged, with their rejection reason."""
        invalid_lines = self.lines.filter("reason IS NOT NULL").selectExpr(
            *REJECTION_COLUMNS
        )
        if not self.layout.brings_ids:
            return invalid_lines
        valid_lines = self.lines.filter("reason IS NULL")
        duplicate_ids = (
            valid_lines.groupBy("id")
            .agg(F.expr("min(line_id) AS first_line_id"), F.expr("count(*) AS claims"))
            .filter("claims > 1")
        )
        duplicate_lines = valid_lines.join(duplicate_ids, "id").filter(
            "line_id > first_line_id"
        )
        return invalid_lines.union(
            duplicate_lines.selectExpr("line_id", "file_name", "line", "'duplicate_id'")
        )


def parse_file(lines: DataFrame, layout: FileLayout) -> ParsedFile:
    """Parse the `lines` (line_id, file_name, line) of `layout`'s file, materializing them to avoid reparsing.

    A line's `position` in its file is derived from `line_id` unless `lines` already has that column.
    """
    lines = lines.filter(f"file_name = {text(layout.file_name)}")
    if not layout.brings_ids and "position" not in lines.columns:
        lines = number_rows(lines, ["file_name"], ["line_id"], "position")

    text_exprs = [
        f"{csv_fields.unquote_field(f'get(raw, {index})', layout.null_marker)} AS {name}_text"
        for index, name in enumerate(layout.fields)
    ]
    cast_exprs = [
        f"{_cast_expr(f'{name}_text', sql_type)} AS {name}"
        for name, sql_type in layout.fields.items()
    ]
    parsed = (
        lines.selectExpr("*", f"{csv_fields.split_raw_fields('line')} AS raw")
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            *lines.columns,
            *layout.fields,
            f"{_rejection_reason_expr(layout)} AS reason",
        )
    )
    return ParsedFile(layout, materialize(parsed, layout.table))


def clean_routes(routes: DataFrame) -> DataFrame:
    """Drop routes with a null source or destination airport. Routes without an airline are kept."""
    return routes.filter(
        "source_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL"
    )


def _cast_expr(value: str, sql_type: str) -> str:
    return (
        value
        if sql_type == "string"
        else csv_fields.parse_strict_number(value, sql_type)
    )


def _rejection_reason_expr(layout: FileLayout) -> str:
    numeric_fields = [
        name for name, sql_type in layout.fields.items() if sql_type != "string"
    ]
    checks_by_reason = {
        "malformed": [
            f"NOT {csv_fields.is_well_formed('line', 'raw', len(layout.fields))}"
        ],
        "bad_number": [
            f"({name} IS NULL AND {name}_text IS NOT NULL)" for name in numeric_fields
        ],
        "missing_value": [f"{name} IS NULL" for name in layout.required],
        "too_long": [
            f"length({name}) > {max_length}"
            for name, max_length in layout.max_lengths.items()
        ],
    }
    cases = [
        f"WHEN {' OR '.join(checks)} THEN '{reason}'"
        for reason, checks in checks_by_reason.items()
        if checks
    ]
    return f"CASE {' '.join(cases)} END"
