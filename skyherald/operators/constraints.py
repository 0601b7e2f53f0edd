"""Database-style constraints, run as a data quality job over arbitrary tables.

Each rule is evaluated on its distinct values and their counts, aggregated in one shuffle for all
rules. Even a heavily skewed value is therefore looked up only once.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.json_text import json_object
from skyherald.functions.literals import is_in, text
from skyherald.sources.scratch import materialize
from skyherald.sources.tables import TableReader, literal_table


@dataclass(frozen=True)
class Constraint(ABC):
    """A rule for one column, applied to rows matching `where`. Its name defaults to table.column."""

    table: str
    column: str
    _: KW_ONLY
    where: str = "true"
    label: str | None = None

    @property
    def name(self) -> str:
        return self.label or f"{self.table}.{self.column}"

    def checked_value(self) -> str:
        """Return a SQL expression for the value to validate, as a string."""
        return f"string({self.column})"

    @abstractmethod
    def is_broken(self) -> str:
        """Return the SQL violation predicate over `value`, `row_count`, `rows_differ` and `is_listed` (in the parent)."""


@dataclass(frozen=True)
class NotNull(Constraint):
    def checked_value(self) -> str:
        return f"IF({self.column} IS NULL, NULL, '')"

    def is_broken(self) -> str:
        return "value IS NULL"


@dataclass(frozen=True)
class OneOf(Constraint):
    values: Sequence[str]

    def is_broken(self) -> str:
        return f"NOT {is_in('value', self.values)}"


@dataclass(frozen=True)
class MaxLength(Constraint):
    characters: int

    def is_broken(self) -> str:
        return f"length(value) > {self.characters}"


@dataclass(frozen=True)
class Unique(Constraint):
    """The key formed by the column and `together_with` must be unique. Keys containing a null are ignored."""

    together_with: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.label or "+".join([super().name, *self.together_with])

    def checked_value(self) -> str:
        columns = [self.column, *self.together_with]
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"IF({all_not_null}, {json_object(columns)}, NULL)"

    def is_broken(self) -> str:
        return "value IS NOT NULL AND row_count > 1"


@dataclass(frozen=True)
class IdentifiesRow(Constraint):
    """Rows with the same value in the column must be exact duplicates."""

    def is_broken(self) -> str:
        return "value IS NOT NULL AND rows_differ"


@dataclass(frozen=True)
class References(Constraint):
    """Foreign key constraint: each non-null value must match an `id` in the `parent` table."""

    parent: str

    def is_broken(self) -> str:
        return "value IS NOT NULL AND NOT is_listed"


class ValidationResult:
    """The result of validating `tables` against `rules`."""

    def __init__(self, tables: TableReader, rules: Sequence[Constraint]):
        if not rules or len({rule.name for rule in rules}) < len(rules):
            raise ValueError(
                "an audit needs rules with distinct names; label those that clash"
            )
        self._rules = rules
        self._checked = [
            _explode_by_constraint(
                tables.read(table), [rule for rule in rules if rule.table == table]
            )
            for table in dict.fromkeys(rule.table for rule in rules)
        ]
        value_dfs = [
            df.selectExpr("rule", "value", "true AS is_use", "digest")
            for df in self._checked
        ]
        parent_key_dfs = [
            tables.read(rule.parent).selectExpr(
                text(rule.name), "string(id)", "false", "0L"
            )
            for rule in rules
            if isinstance(rule, References)
        ]
        violation_cases = " ".join(
            f"WHEN {text(rule.name)} THEN {rule.is_broken()}" for rule in rules
        )
        self._findings = materialize(
            reduce(DataFrame.union, value_dfs + parent_key_dfs)
            .groupBy("value", "rule")
            .agg(
                F.expr("count_if(is_use) AS row_count"),
                F.expr("bool_or(NOT is_use) AS is_listed"),
                F.expr("min(digest) != max(digest) AS rows_differ"),
            )
            .filter("row_count > 0")
            .selectExpr("*", f"nvl(CASE rule {violation_cases} END, false) AS is_bad")
            .groupBy(
                "rule",
                "is_bad",
                F.expr("value IS NULL AS is_null"),
                F.expr("IF(is_bad, value, NULL) AS bad_value"),
            )
            .agg(F.expr("sum(row_count) AS row_count")),
            "audit",
        )

    def summary(self) -> DataFrame:
        """Return one row per rule with checked_rows, null_rows, bad_rows and distinct bad_values."""
        rule_names = [[rule.name] for rule in self._rules]
        return (
            literal_table(self._findings.sparkSession, rule_names, "rule string")
            .unionByName(self._findings, allowMissingColumns=True)
            .groupBy("rule")
            .agg(
                F.expr("nvl(sum(row_count), 0) AS checked_rows"),
                F.expr("nvl(sum(row_count) FILTER (WHERE is_null), 0) AS null_rows"),
                F.expr("nvl(sum(row_count) FILTER (WHERE is_bad), 0) AS bad_rows"),
                F.expr("count(bad_value) AS bad_values"),
            )
        )

    def violations(self) -> DataFrame:
        """Return one row per invalid record and violated rule, with rule, value and `row_json`."""
        invalid_values = self._findings.filter("is_bad").selectExpr(
            "rule AS broken_rule", "bad_value"
        )
        join_condition = F.expr("rule = broken_rule AND value <=> bad_value")
        violation_dfs = (
            df.join(invalid_values, join_condition, "left_semi").selectExpr(
                "rule", "value", f"{json_object(['record.*'])} AS row_json"
            )
            for df in self._checked
        )
        return reduce(DataFrame.union, violation_dfs)


def _explode_by_constraint(df: DataFrame, rules: Sequence[Constraint]) -> DataFrame:
    """Emit each row as a `record` struct once per applicable rule, in a single table scan."""
    checks = ", ".join(
        f"IF({rule.where}, {text(rule.name)}, NULL), {rule.checked_value()}"
        for rule in rules
    )
    stack_expr = f"stack({len(rules)}, {checks}) AS (rule, value)"
    needs_digest = any(isinstance(rule, IdentifiesRow) for rule in rules)
    digest = f"xxhash64({json_object(['*'])})" if needs_digest else "0L"
    return df.selectExpr(
        "struct(*) AS record", f"{digest} AS digest", stack_expr
    ).filter("rule IS NOT NULL")
