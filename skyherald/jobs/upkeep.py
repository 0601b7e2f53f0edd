"""Table maintenance for a running service: target expiry, alert archival and constraint audits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from skyherald.jobs import names, setup
from skyherald.operators import scopes
from skyherald.operators.constraints import (
    ValidationResult,
    Constraint,
    IdentifiesRow,
    NotNull,
    OneOf,
    References,
    Unique,
)
from skyherald.schemas import (
    FLIGHT,
    FLIGHT_STATUSES,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    STORED_TABLES,
    TARGET_TYPES,
    columns_of,
)
from skyherald.sources.store import Transaction
from skyherald.sources.tables import TableReader

EXPIRED_TARGETS = "expired_targets"
VIOLATIONS = "constraint_violations"

FOREIGN_KEY_AND_ENUM_CONSTRAINTS = (
    References("conditions", "template_id", "condition_templates"),
    References("alerts", "condition_id", "conditions"),
    References("alerts", "target_id", "flights", where=f"target_type = '{FLIGHT}'"),
    References("alerts_staging", "condition_id", "conditions"),
    References("readings", "condition_id", "conditions"),
    References("user_subscriptions", "subscription_id", "subscriptions"),
    References("user_subscription_conditions", "condition_id", "conditions"),
    References(
        "user_subscription_conditions", "user_subscription_id", "user_subscriptions"
    ),
    References("preference_updates", "preference_id", "user_subscription_conditions"),
    OneOf("flights", "status", FLIGHT_STATUSES),
    OneOf("alerts", "target_type", TARGET_TYPES),
    OneOf("condition_templates", "target_type", TARGET_TYPES),
)

UNIQUE_CONSTRAINTS = (
    *(Unique(table, "id") for table in STORED_TABLES),
    Unique("condition_templates", "name"),
    Unique("alerts", "condition_id", ["target_id"]),
    Unique("user_subscriptions", "user_id", ["subscription_id"]),
    Unique("user_subscription_conditions", "user_subscription_id", ["condition_id"]),
    Unique("import_lines", "line_id"),
    Unique("notifications", "seq"),
    *(
        IdentifiesRow(feed, "seq")
        for feed in ("alerts_staging", "readings", "preference_updates")
    ),
    *(
        NotNull(table, column, label=f"{table}.{column} required")
        for table in SCHEMAS
        for column in columns_of(table)
        if column not in OPTIONAL_COLUMNS.get(table, ())
    ),
)


def expire_targets(tx: Transaction, built_at: datetime, now: datetime) -> None:
    """Remove targets whose flights have all landed by `now` from the snapshot taken at `built_at`.

    Subscriptions with a custom scope keep their targets until the next rebuild.
    """
    resolved = scopes.resolve_scope_names(
        tx.read(names.SUBSCRIPTIONS), setup.read_scopes(tx)
    )
    standard_ids = resolved.filter(
        resolved.scope_name == scopes.STANDARD_SCOPE.name
    ).selectExpr("subscription_id AS id")
    inbound = scopes.inbound_scopes(standard_ids, tx.read(names.FLIGHTS), built_at)
    expired = tx.replace(EXPIRED_TARGETS, scopes.expired_targets(inbound, now)).result()
    tx.replace(
        names.TARGETS,
        tx.read(names.TARGETS).join(
            expired, scopes.SUBSCRIPTION_TARGET_KEY, "left_anti"
        ),
    )


def archive_unwatched(tx: Transaction, targets: DataFrame, cutoff: datetime) -> None:
    """Archive alerts that no subscription watches and that were last updated before `cutoff`."""
    alerts = tx.read(names.ALERTS)
    archived = tx.append(
        names.ALERT_ARCHIVE, scopes.unwatched_alerts(alerts, targets, cutoff)
    ).result()
    tx.replace(names.ALERTS, alerts.join(archived, "id", "left_anti"))


def audit_constraints(
    tx: Transaction, tables: TableReader, constraints: Sequence[Constraint]
) -> DataFrame:
    """Write the rows of `tables` that violate `constraints` and return the counts per constraint."""
    validation = ValidationResult(tables, constraints)
    tx.replace(VIOLATIONS, validation.violations())
    return validation.summary()
