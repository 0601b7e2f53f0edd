"""Names of the state tables, input feeds and output logs used by the jobs."""

ALERTS = "alerts"
ALERT_ARCHIVE = "alert_archive"
CATALOG = "condition_catalog"
CONDITIONS = "conditions"
FLIGHTS = "flights"
PREFERENCES = "user_subscription_conditions"
SCOPES = "scope_definitions"
STAGING = "alerts_staging"
SUBSCRIPTIONS = "subscriptions"
TARGETS = "subscription_targets"
TEMPLATES = "condition_templates"
USERS = "users"
USER_SUBSCRIPTIONS = "user_subscriptions"

IMPORT_LINES = "import_lines"
NOTIFICATIONS = "notifications"
READINGS = "readings"
REQUESTS = "preference_updates"

ALERT_CHANGES = "alert_changes"
ALERT_MESSAGES = "alert_messages"
OUTBOX = "outbox"
OUTBOX_PAGES = "outbox_pages"
PREFERENCE_EVENTS = "preference_events"
TOGGLE_MESSAGES = "toggle_messages"


def quarantine_table(source: str) -> str:
    """Return the name of the table that holds rejected rows from a feed or source file."""
    return f"quarantine/{source}"


def receipts_table(feed: str) -> str:
    """Return the name of the table that tracks a feed's processed sequence numbers."""
    return f"receipts/{feed}"


def deleted_rows_table(table: str) -> str:
    """Return the name of the table that holds rows deleted from `table`."""
    return f"removed/{table}"
