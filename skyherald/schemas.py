"""Schemas, keys and allowed values for the service's tables and feeds."""

FLIGHT = "flight"
SOURCE_AIRPORT = "source_airport"
DESTINATION_AIRPORT = "destination_airport"
TARGET_TYPES = (FLIGHT, SOURCE_AIRPORT, DESTINATION_AIRPORT)
AIRPORT_ROLES = (SOURCE_AIRPORT, DESTINATION_AIRPORT)

FLIGHT_STATUSES = ("scheduled", "departed", "arrived", "cancelled", "delayed")
ACTIVE_STATUSES = ("scheduled", "departed", "delayed")

ALERT_CHANNEL = "user_subscription_alerts"
TOGGLE_CHANNEL = "subscription_condition_changes"

# Flight and airport ids overlap, so the target key includes the type. Both keys lead with their most
# selective column, because Spark sorts fastest when the first column decides the comparison.
TARGET_KEY = ["target_id", "target_type"]
ALERT_KEY = ["target_id", "condition_id"]

STORED_TABLES = {
    "flights": (
        "id bigint, route_id bigint, airline_id bigint, flight_number string, "
        "source_airport_id bigint, destination_airport_id bigint, "
        "departure_time timestamp, arrival_time timestamp, status string"
    ),
    "condition_templates": "id bigint, name string, description string, target_type string",
    "conditions": "id bigint, template_id bigint, threshold int, severity int",
    "subscriptions": "id bigint, name string, view_name string",
    "user_subscriptions": (
        "id bigint, user_id bigint, subscription_id bigint, "
        "pushed_at timestamp, alerts_triggered_at timestamp"
    ),
    # last_seq identifies the request that last changed the preference; files without it read as null.
    "user_subscription_conditions": (
        "id bigint, user_subscription_id bigint, condition_id bigint, is_on boolean, "
        "last_changed_at timestamp, last_seq bigint"
    ),
    "alerts": (
        "id bigint, condition_id bigint, target_id bigint, target_type string, is_on boolean, "
        "received_at timestamp, payload string, updated_at timestamp"
    ),
}

FEEDS = {
    "import_lines": "line_id bigint, file_name string, line string",
    "alerts_staging": (
        "seq bigint, batch_ts timestamp, condition_id bigint, target_id bigint, is_on boolean, "
        "payload string, received_at timestamp"
    ),
    "readings": (
        "seq bigint, condition_id bigint, target_id bigint, value double, payload string, "
        "received_at timestamp"
    ),
    "preference_updates": "seq bigint, preference_id bigint, request string, changed_at timestamp",
    "notifications": "seq bigint, channel string, body string, sent_at timestamp",
}

SCHEMAS = STORED_TABLES | FEEDS

# Nullable columns. All others are required.
OPTIONAL_COLUMNS = {
    "user_subscriptions": ("pushed_at", "alerts_triggered_at"),
    "user_subscription_conditions": ("last_changed_at", "last_seq"),
    "alerts_staging": ("condition_id", "target_id", "payload"),
    "readings": ("condition_id", "target_id", "value", "payload"),
    "preference_updates": ("preference_id", "request"),
}


def columns_of(table: str) -> list[str]:
    """Return the column names of a declared table or feed, in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]
