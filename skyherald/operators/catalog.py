"""The rule catalog. A template defines a rule type; a condition assigns it a threshold."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyherald.functions.literals import is_in
from skyherald.operators.broadcasts import MAX_BROADCAST_BYTES, broadcast_if_small
from skyherald.operators.ids import number_rows
from skyherald.schemas import DESTINATION_AIRPORT, FLIGHT, SCHEMAS, SOURCE_AIRPORT
from skyherald.session import estimated_bytes
from skyherald.sources.tables import TableReader, literal_table

MAX_COLLECTED_VALUES = 10_000


class ThresholdRule(NamedTuple):
    """A threshold and a severity for the template called `name`."""

    name: str
    threshold: int
    severity: int


# Default rules for a new installation.
DEFAULT_RULES = (
    ThresholdRule("fog", 200, 1),
    ThresholdRule("wind", 30, 2),
    ThresholdRule("temperature", 35, 1),
    ThresholdRule("runway_blocked", 1, 3),
    ThresholdRule("arrival_delay", 15, 2),
    ThresholdRule("departure_delay", 15, 2),
    ThresholdRule("deicing_needed", 1, 3),
    ThresholdRule("low_visibility", 500, 1),
    ThresholdRule("strong_headwind", 25, 2),
    ThresholdRule("heavy_rain", 10, 2),
    ThresholdRule("thunderstorm", 1, 3),
    ThresholdRule("snowfall", 2, 2),
    ThresholdRule("crosswind_alert", 20, 2),
    ThresholdRule("low_altitude", -3000, 3),
    ThresholdRule("high_speed", 500, 2),
    ThresholdRule("low_fuel", -20, 3),
)

# Default templates for a new installation, grouped by target type, in id order.
DEFAULT_TEMPLATES = {
    FLIGHT: ("low_altitude", "high_speed", "low_fuel"),
    DESTINATION_AIRPORT: (
        "fog",
        "wind",
        "temperature",
        "runway_blocked",
        "arrival_delay",
    ),
    SOURCE_AIRPORT: (
        "departure_delay",
        "deicing_needed",
        "low_visibility",
        "strong_headwind",
        "heavy_rain",
        "thunderstorm",
        "snowfall",
        "crosswind_alert",
    ),
}

# Templates that fire below their threshold; all others fire above it.
BELOW_THRESHOLD_TEMPLATES = ("fog", "low_altitude", "low_fuel")


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Build a condition_templates table from `DEFAULT_TEMPLATES`."""
    templates = [
        (name, target_type)
        for target_type, names in DEFAULT_TEMPLATES.items()
        for name in names
    ]
    rows = [
        (
            template_id,
            name,
            f"{name} check for a {target_type}".replace("_", " "),
            target_type,
        )
        for template_id, (name, target_type) in enumerate(templates, start=1)
    ]
    return literal_table(spark, rows, SCHEMAS["condition_templates"])


def resolve_conditions(
    rules: Iterable[ThresholdRule], templates: DataFrame
) -> DataFrame:
    """Build a conditions table from the rules that match a template, assigning ids in template order."""
    rules_df = literal_table(
        templates.sparkSession,
        [(0, position, *rule) for position, rule in enumerate(rules)],
        "rule_list int, place int, name string, threshold int, severity int",
    )
    matched_df = rules_df.join(
        templates.selectExpr("id AS template_id", "name"), "name"
    )
    numbered_df = number_rows(matched_df, ["rule_list"], ["template_id", "place"], "id")
    return numbered_df.selectExpr("id", "template_id", "threshold", "severity")


def condition_catalog(
    conditions: DataFrame,
    templates: DataFrame,
    fires_below: Sequence[str] = BELOW_THRESHOLD_TEMPLATES,
) -> DataFrame:
    """Inner-join conditions to their templates, returning the columns needed for evaluation and routing."""
    is_below = is_in("name", fires_below) if fires_below else "false"
    template_lookup = templates.selectExpr("id AS template_id", "name", "target_type")
    return conditions.join(template_lookup, "template_id").selectExpr(
        "id AS condition_id",
        "template_id",
        "name",
        "target_type",
        "threshold",
        "severity",
        f"IF({is_below}, 'below', 'above') AS direction",
    )


def read_catalog(tables: TableReader) -> DataFrame:
    """Read the condition catalog, broadcasting it if small so that joins avoid shuffling the feed."""
    sources = tables.read("conditions"), tables.read("condition_templates")
    return broadcast_if_small(condition_catalog(*sources), *sources)


def collect_distinct_values(conditions: DataFrame, column: str) -> list:
    """Collect a column's sorted distinct values, for plans that need one expression per value."""
    values = conditions.select(column).distinct().take(MAX_COLLECTED_VALUES + 1)
    if len(values) > MAX_COLLECTED_VALUES:
        raise ValueError(
            f"the conditions have more than {MAX_COLLECTED_VALUES} different values of {column}"
        )
    return sorted(value for (value,) in values)


def explode_by_condition(rows: DataFrame, conditions: DataFrame) -> DataFrame:
    """Repeat each row once per condition, adding a `condition_id` column.

    Conditions are service configuration, so their ids normally fit in one small array and no shuffle
    is needed. Above the broadcast size limit, they are joined in hash buckets.
    """
    num_buckets = estimated_bytes(conditions) // MAX_BROADCAST_BYTES + 1
    if num_buckets > 1:
        replicated_df = rows.selectExpr(
            "*", f"explode(sequence(0, {num_buckets - 1})) AS block"
        )
        bucketed_conditions = conditions.selectExpr(
            "id AS condition_id", f"pmod(hash(id), {num_buckets}) AS block"
        )
        return replicated_df.join(bucketed_conditions, "block").drop("block")
    condition_ids = conditions.selectExpr("collect_list(id)").scalar()
    with_ids_df = rows.withColumn("condition_ids", condition_ids)
    return with_ids_df.selectExpr(
        *rows.columns, "explode(condition_ids) AS condition_id"
    )
