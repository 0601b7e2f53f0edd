"""Test each exact report on small boundary cases against hand-computed results."""

import pytest

from skyherald.plans.registry import PLANS
from skyherald.schemas import SCHEMAS, columns_of
from tests.support import at, collect_sorted_tuples, write_tables

TARGET_TYPE_BY_CONDITION = {
    1: "flight",
    2: "source_airport",
    3: "destination_airport",
    4: "flight",
}
RULE_TABLES = {
    "condition_templates": [
        (n, name, "", TARGET_TYPE_BY_CONDITION[n])
        for n, name in enumerate(("speed", "wind", "snow"), 1)
    ],
    "conditions": [(1, 1, 10, 1), (2, 2, 10, 3), (3, 3, 10, 3), (4, 1, 20, 2)],
}


def make_alert(alert_id, condition, target, is_on=True, minute=-10):
    return (
        alert_id,
        condition,
        target,
        TARGET_TYPE_BY_CONDITION[condition],
        is_on,
        at(minute),
        "p",
        at(minute),
    )


def make_report(
    seq, batch_minute, is_on, received_minute=None, condition=1, target=7, payload="p"
):
    return (
        seq,
        at(batch_minute),
        condition,
        target,
        is_on,
        payload,
        at(batch_minute if received_minute is None else received_minute),
    )


def make_flight(
    flight_id, source, destination, leaves=0, status="scheduled", airline=1
):
    return (
        flight_id,
        flight_id,
        airline,
        "XX",
        source,
        destination,
        at(leaves),
        at(leaves + 60),
        status,
    )


def make_reading(seq, value, minute=0, target=7):
    return seq, 1, target, float(value), "p", at(minute)


def readings(*values):
    return [make_reading(seq, value) for seq, value in enumerate(values)]


# User 1 subscribes to airports 5 and 6, each with a flight from airport 1. User 2 has muted condition 1.
AUDIENCE_TABLES = {
    "flights": [make_flight(7, 1, 5), make_flight(8, 1, 6)],
    "subscriptions": [(5, "Five", "five"), (6, "Six", "six")],
    "user_subscriptions": [
        (1, 1, 5, None, None),
        (2, 1, 6, at(-10), None),
        (3, 2, 5, at(-20), None),
    ],
    "user_subscription_conditions": [
        (n, n // 10, n % 10, n != 31, None) for n in (11, 12, 21, 22, 31)
    ],
}
RAISED_ALERT_TABLES = AUDIENCE_TABLES | {
    "alerts": [make_alert(1, 1, 7), make_alert(2, 2, 1), make_alert(3, 1, 1)]
}

CASES = {
    "alert_episodes": (
        {
            "alerts": [make_alert(1, 1, 7)],
            "alerts_staging": [make_report(1, 5, False), make_report(2, 10, True)],
        },
        [
            (1, 7, 1, "flight", at(-10), at(5), 900.0),
            (1, 7, 2, "flight", at(10), None, None),
        ],
    ),
    "flapping_alerts": (
        {
            "alerts": [make_alert(1, 1, 29, False), make_alert(2, 1, 30, False)],
            "alerts_staging": [
                make_report(
                    10 * last_minute + n, minute, n % 2 == 0, target=last_minute
                )
                for last_minute in (29, 30)
                for n, minute in enumerate((0, 10, 20, last_minute))
            ],
        },
        [(1, 29, "flight", 4, 4, at(0))],
    ),
    "swallowed_alarms": (
        {
            "alerts": [make_alert(1, 1, 8)],
            "alerts_staging": [
                make_report(seq, 5, seq % 2 == 0, 4, target=seq // 2)
                for seq in (14, 14, 15, 16, 17)
            ],
        },
        [(at(5), 1, 7, 1, at(4), at(4), 15)],
    ),
    "late_flips": (
        {
            "alerts_staging": [
                make_report(1, 5, True, 4),
                make_report(2, 10, False, 4),
                make_report(3, 15, True, 3),
            ]
        },
        [(at(15), 1, 7, True, at(3), at(4), 60.0)],
    ),
    "change_suppression_rollup": (
        {
            "alerts_staging": [
                *(make_report(n, min(n, 2), True) for n in (1, 1, 2, 3)),
                make_report(4, 2, False, payload=None),
            ]
        },
        [
            (*group, 4, 2, 1, 0.75)
            for group in (
                ("target_type", "flight"),
                ("template", "speed"),
                ("total", "all"),
            )
        ],
    ),
    "changes_with_last_reading": (
        {
            "alerts_staging": [
                make_report(1, 15, True),
                make_report(2, 15, True, target=8),
            ],
            "readings": [
                *readings(1, 2),
                make_reading(2, "nan", 10),
                make_reading(3, 4, 15.01),
                make_reading(4, 5, -0.01, 8),
            ],
        },
        [
            (at(15), 1, 7, True, at(15), 1, at(0), 2.0),
            (at(15), 1, 8, True, at(15), None, None, None),
        ],
    ),
    "batch_metrics": (
        AUDIENCE_TABLES
        | {
            "alerts_staging": [
                *[make_report(1, 5, True, payload="é")] * 2,
                make_report(2, 5, True, target=9, payload=None),
            ]
        },
        [(at(5), 3, 4, 2, 1, 1)],
    ),
    "feed_coverage_gaps": (
        RAISED_ALERT_TABLES
        | {
            "flights": [make_flight(7, 1, 5)],
            "alerts_staging": [
                make_report(1, 90, True),
                make_report(2, 90, True, condition=2, target=1, payload=None),
                make_report(3, 100, True, condition=3, target=5),
                make_report(4, 89, True, condition=4),
            ],
        },
        [
            (2, 1, "source_airport", "never", None, 1, True),
            (4, 7, "flight", "stale", at(89), 1, None),
        ],
    ),
    "alert_reach": (
        RAISED_ALERT_TABLES,
        [
            (1, 1, "flight", 7, 2, 2, 1),
            (2, 2, "source_airport", 1, 2, 2, 2),
            (3, 1, "flight", 1, 0, 0, 0),
        ],
    ),
    "delivery_backlog": (
        RAISED_ALERT_TABLES,
        [(5, 2, 1, 1, 2, 2, 2, at(-10)), (6, 1, 0, 0, 0, 0, 0, None)],
    ),
    "user_alert_digest": (RAISED_ALERT_TABLES, [(1, 2, 2, 3, [2, 1])]),
    "remove_followers": (RAISED_ALERT_TABLES, [(3, 2, 5, 1, 0, 0)]),
    "condition_mute_rates": (
        AUDIENCE_TABLES
        | {
            "preference_updates": [
                (1, 31, "flip", at()),
                (2, 12, "off", at()),
                (3, 12, "off", at()),
            ]
        },
        [
            (1, 1, 3, 1, 0, 1, 0, 0.0),
            (2, 3, 2, 0, 1, 0, 1, 0.5),
            (3, 3, *[0] * 5, None),
            (4, 2, *[0] * 5, None),
        ],
    ),
    "threshold_what_if": (
        {"readings": readings(9, 10, 9, 11)},
        [
            (1, 80, 8, 4, 1, 1),
            (1, 90, 9, 2, 2, 1),
            (1, 100, 10, 1, 1, 1),
            (1, 110, 11, 0, 0, 0),
            (1, 120, 12, 0, 0, 0),
        ],
    ),
    "sensor_outliers": (
        {"readings": readings(0, 1, 2, 3, 10, 11)},
        [(5, 1, 7, at(), 11.0, 2.0, 1.0, True)],
    ),
    "flight_alert_board": (
        {
            "flights": [make_flight(7, 1, 5), make_flight(9, 1, 5, leaves=-60)],
            "alerts": [
                make_alert(1, 1, 7),
                make_alert(2, 2, 1),
                make_alert(3, 3, 5),
                make_alert(4, 3, 1),
                make_alert(5, 4, 7, False),
            ],
        },
        [(7, "XX", 1, 1, 1, 3, 2)],
    ),
    "flight_alert_exposure": (
        {
            "flights": [
                make_flight(7, 1, 5),
                make_flight(8, 1, 5, leaves=10),
                make_flight(9, 1, 5, 5, "cancelled"),
            ],
            "alerts": [make_alert(1, 2, 1, minute=0)],
            "alerts_staging": [make_report(1, 10, False, condition=2, target=1)],
        },
        [(7, 1, 0, 0, 3)],
    ),
    "condition_cooccurrence": (
        {
            "alerts": [
                make_alert(1, 1, 7),
                make_alert(2, 4, 7),
                make_alert(3, 2, 7),
                make_alert(4, 1, 8, False),
                make_alert(5, 4, 8, False),
            ]
        },
        [(1, 4, 2, 1, 1, 1, 2.0)],
    ),
    "disruption_hops": (
        {
            "alerts": [
                make_alert(1, 2, 1),
                make_alert(2, 3, 2),
                make_alert(3, 2, 9, False),
            ],
            "flights": [
                make_flight(1, 1, 5),
                make_flight(2, 2, 5),
                make_flight(3, 5, 6),
                make_flight(4, 9, 1),
                make_flight(5, 6, 7, -60),
            ],
        },
        [(1, 0, 1), (2, 0, 2), (5, 1, 1), (6, 2, 1)],
    ),
    "group_alert_incidents": (
        {
            "alerts": [
                *(make_alert(10 + n, 2, n) for n in (1, 2, 3, 4)),
                make_alert(15, 3, 2),
            ],
            "flights": [
                make_flight(1, 1, 2),
                make_flight(2, 3, 2),
                make_flight(3, 3, 4, status="cancelled"),
            ],
        },
        [
            (11, 2, 1, 11, 3),
            (12, 2, 2, 11, 3),
            (13, 2, 3, 11, 3),
            (14, 2, 4, 14, 1),
            (15, 3, 2, 15, 1),
        ],
    ),
    "knock_on_flights": (
        {
            "flights": [
                make_flight(1, 1, 2, status="delayed"),
                *(
                    make_flight(departure_minute, 2, 3, departure_minute)
                    for departure_minute in (60, 150, 151)
                ),
                make_flight(2, 2, 3, 100, airline=2),
            ]
        },
        [(1, 1, 2, 0, 1), (150, 1, 3, 1, 1)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_boundary_case(spark, tmp_path, with_siblings, name):
    def check(name):
        tables, expected = CASES[name]
        assert (
            collect_sorted_tuples(
                PLANS[name](spark, write_tables(tmp_path / name, RULE_TABLES | tables))
            )
            == expected
        )

    with_siblings(check)


def test_key_audit_flags_nulls_and_key_conflicts_but_not_exact_duplicates(
    spark, tmp_path
):
    required_columns = {
        "user_subscriptions": "id user_id subscription_id".split(),
        "user_subscription_conditions": "id user_subscription_id condition_id is_on".split(),
        "alerts_staging": "seq batch_ts is_on received_at".split(),
        "readings": "seq received_at".split(),
        "preference_updates": "seq changed_at".split(),
    }
    tables = {
        name: [[None for column in columns_of(name) if column != "last_seq"]]
        for name in SCHEMAS
    }
    tables["alerts_staging"] += [make_report(1, 5, True)] * 2
    tables["readings"] += [make_reading(1, 1), make_reading(1, 2)]

    audit = PLANS["audit_table_keys"](spark, write_tables(tmp_path, tables))

    null_violations = {
        f"{name}.{column} required": 1
        for name in SCHEMAS
        for column in required_columns.get(name, columns_of(name))
    }
    assert dict(
        collect_sorted_tuples(audit.filter("bad_rows > 0"), "rule", "bad_rows")
    ) == null_violations | {"readings.seq": 2}
