"""Evaluate numeric readings against thresholds to produce on/off reports."""

from pyspark.sql import DataFrame

# Spark orders NaN above infinity, so this one comparison rules out both.
HAS_FINITE_VALUE = "abs(value) < double('inf')"


def breaches_threshold(value: str, threshold: str) -> str:
    """Build a SQL predicate for whether `value` is strictly beyond `threshold` in the catalog's `direction`."""
    return f"IF(direction = 'below', {value} < {threshold}, {value} > {threshold})"


def flag_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return valid readings with their catalog columns and an `is_on` flag, keeping duplicates."""
    return (
        readings.filter(f"target_id IS NOT NULL AND {HAS_FINITE_VALUE}")
        .join(catalog, "condition_id")
        .selectExpr("*", f"{breaches_threshold('value', 'threshold')} AS is_on")
    )


def evaluate_thresholds(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate readings by seq, then apply `flag_readings`."""
    return flag_readings(readings.dropDuplicates(["seq"]), catalog)


def get_rejected_readings(
    readings: DataFrame, catalog: DataFrame, *, need_payload: bool = False
) -> DataFrame:
    """Return invalid readings with all their columns and the first matching rejection `reason`."""
    reason = f"""CASE
        WHEN condition_id IS NULL THEN 'null_condition'
        WHEN template_id IS NULL THEN 'unknown_condition'
        WHEN target_id IS NULL THEN 'null_target'
        WHEN value IS NULL THEN 'null_value'
        WHEN NOT {HAS_FINITE_VALUE} THEN 'not_finite'
        WHEN payload IS NULL AND {need_payload} THEN 'null_payload' END"""
    return (
        readings.join(catalog, "condition_id", "left")
        .selectExpr(*readings.columns, f"{reason} AS reason")
        .filter("reason IS NOT NULL")
    )
