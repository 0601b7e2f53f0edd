"""Small random edge-case tables that satisfy the schema constraints but no other assumptions.

All data is synthetic, including the malformed lines and messages. Values come from narrow ranges so
that ties, duplicates and boundary values are common. The data is skewed: one alert key, follower list,
preference and airport each account for about a third of their table. It also includes future and
out-of-order timestamps, orphaned foreign keys, and negative or 64-bit IDs.
"""

import json
import math
import random

from tests.support import at

LARGE_ID = 2**62

TEMPLATES = [
    (1, "low_fuel", "", "flight"),
    (2, "fog", "", "destination_airport"),
    (3, "wind", "", "source_airport"),
    (4, "Fog", "", "source_airport"),
    (5, "high_speed", "", "runway"),
    (9, "snowfall", "", "flight"),
]
CONDITIONS = [
    (1, 1, -7, 3),
    (2, 2, 5, 1),
    (3, 3, 5, 4),
    (4, 3, 9, 2),
    (5, 4, 0, 3),
    (6, 5, 1, 1),
    (7, 77, 1, 2),
    (LARGE_ID, 1, 3, -1),
]
PAYLOADS = [
    "",
    "{test:true}",
    '{"a":"b\\"c"}',
    "tab\tline\nend\x1f",
    "żółć ✈ 𝄞",
    "x" * 300,
]

MALFORMED_BODIES = [
    "",
    "ping",
    "null",
    "[]",
    "{}",
    '{"user_subscription_ids":[1',
    '{"user_subscription_ids":[1]} x',
    '{"user_subscription_ids":[1,null]}',
    '{"user_subscription_ids":[1,"2"]}',
    '{"user_subscription_ids":[1.0]}',
    '{"user_subscription_ids":[9223372036854775808]}',
    '{"user_subscription_ids":1}',
    '{"user_subscription_ids":null,"id":null}',
    '{"User_Subscription_Ids":[1],"ID":3}',
    '[{"user_subscription_ids":[1],"id":1}]',
    "{'id':1,'is_on':true}",
    '{"id":"1","is_on":true}',
    '{"id":1,"is_on":1}',
    '{"id":1,"is_on":true},{"id":2}',
    ' {"is_on" : true,\n"x":{"id":"no"}, "id":2} ',
]
EDGE_CASE_FIELDS = [
    "",
    '""',
    "\\N",
    '"\\N"',
    '"a,b"',
    '"q""q"',
    '"back\\"',
    'a"b',
    '"open',
    '"a"b',
    " 7 ",
]
EDGE_CASE_FIELDS += [
    "+3",
    "1.5",
    "1e2",
    "NaN",
    "99999999999",
    "9" * 20,
    "𝄞𝄞𝄞",
    '"12"',
    "much too long a code",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every declared table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "condition_templates": TEMPLATES,
        "conditions": CONDITIONS,
        "subscriptions": [
            (n, f"Airport {n}", f"scope of `{n}`") for n in (1, 2, 3, -4, LARGE_ID, 55)
        ],
        "flights": generator.flights(),
        "user_subscriptions": generator.followers(),
        "user_subscription_conditions": generator.preferences(),
        "alerts": generator.alerts(),
        "alerts_staging": generator.reports(),
        "readings": generator.readings(),
        "preference_updates": generator.requests(),
        "notifications": generator.notifications(),
        "import_lines": generator.lines(),
    }


class _TableGenerator:
    airports = [1, 2, 3, -4, 5, 6, 7, 8, LARGE_ID]
    follower_ids = [1, 2, 3, 4, 5, 6, 7, 8, 999, 1000, -1, -1000, -1001, LARGE_ID + 1]
    condition_ids = [row[0] for row in CONDITIONS] + [99]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.clock_runs_backwards = seed % 2 == 1

    def skewed(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def maybe(self, value):
        return None if self.random.random() < 0.06 else value

    def flag(self):
        return self.random.random() < 0.5

    def time(self, start, end, step=5):
        return at(self.random.randrange(start, end + 1, step))

    def with_copies(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + [rows[3]] * (len(rows) // 5)
        )
        self.random.shuffle(rows)
        return rows

    def key(self):
        if self.random.random() < 1 / 3:
            return 3, 1
        return self.maybe(self.pick(self.condition_ids)), self.maybe(
            self.pick(self.airports)
        )

    def flights(self):
        statuses = ["scheduled"] * 6 + [
            "departed",
            "delayed",
            "cancelled",
            "arrived",
            "Delayed ",
        ]
        return [
            (
                flight_id,
                flight_id,
                self.skewed([1, 2]),
                "XX0001",
                self.skewed(self.airports),
                self.skewed(self.airports),
                self.time(-60, 180, 15),
                self.time(-30, 180, 15),
                self.pick(statuses),
            )
            for flight_id in [*range(1, 70), -4, LARGE_ID]
        ]

    def followers(self):
        pairs = [
            (user, airport)
            for user in range(1, 6)
            for airport in (1, 2, 3, LARGE_ID, 66)
        ]
        sampled_pairs = self.random.sample(pairs, len(self.follower_ids))
        return [
            (
                follower_id,
                *pair,
                self.pick([None, self.time(-20, 45), at(120)]),
                self.maybe(self.time(-20, 20)),
            )
            for follower_id, pair in zip(self.follower_ids, sampled_pairs)
        ]

    def preferences(self):
        pairs = [(f, c) for f in [*self.follower_ids, 404] for c in self.condition_ids]
        sampled_pairs = self.random.sample(pairs, 115)
        return [
            (preference_id, *pair, self.random.random() < 0.7, self.maybe(at(-60)))
            for preference_id, pair in enumerate(sampled_pairs)
        ]

    def alerts(self):
        keys = self.random.sample(
            [(c, t) for c in self.condition_ids for t in self.airports], 50
        )
        target_types = [
            "flight",
            "source_airport",
            "source_airport",
            "destination_airport",
            "Flight",
        ]
        return [
            (
                3 * i - 9,
                *key,
                self.pick(target_types),
                self.random.random() < 0.7,
                self.time(-30, 30),
                self.pick(PAYLOADS),
                self.pick(
                    [self.time(-70, 5), self.time(-5, 130), at(milliseconds=200)]
                ),
            )
            for i, key in enumerate(keys)
        ]

    def reports(self):
        rows = []
        for seq in self.random.sample(range(-50, 5000), 450):
            batch_time = self.random.randrange(5, 61, 5)
            received_at = self.time(
                batch_time - 20, batch_time + 5 if seq % 50 else batch_time + 600
            )
            payload = self.maybe(self.pick(PAYLOADS) + str(seq))
            rows.append(
                (seq, at(batch_time), *self.key(), self.flag(), payload, received_at)
            )
        return self.with_copies(
            [*rows, (LARGE_ID, at(65), None, 1, True, None, at(65))]
        )

    def readings(self):
        values = [
            *map(float, range(-9, 12)),
            4.5,
            1e308,
            math.nan,
            math.inf,
            -math.inf,
            None,
        ]
        rows = [
            (
                seq,
                *self.key(),
                self.pick(values),
                self.maybe(self.pick(PAYLOADS)),
                at(
                    seq // 5 - self.pick([0, 0, 0, 1, 3, 9]),
                    microseconds=self.pick([0, 0, 1]),
                ),
            )
            for seq in range(600)
        ]
        return self.with_copies(rows)

    def requests(self):
        actions = ["on", "off", "flip"] * 4 + ["OFF", "on ", None]
        rows = [
            (
                seq,
                self.maybe(self.skewed(range(120))),
                self.pick(actions),
                self.time(0, 70) if self.clock_runs_backwards else at(seq // 20 * 2.5),
            )
            for seq in range(0, 600, 2)
        ]
        return self.with_copies(rows)

    def notifications(self):
        channels = ["user_subscription_alerts", "subscription_condition_changes"]
        messages = [
            (channel, body) for channel in channels for body in MALFORMED_BODIES
        ]
        for _ in range(60):
            ids = self.random.choices(
                [*self.follower_ids, 404], k=self.random.randrange(6)
            )
            messages.append((channels[0], json.dumps({"user_subscription_ids": ids})))
            toggle = {
                "id": self.skewed(range(120)),
                "is_on": self.flag(),
                "user_subscription_id": 7,
            }
            messages.append(
                (self.pick([channels[1]] * 9 + ["other"]), json.dumps(toggle))
            )
        return [
            (
                seq,
                *message,
                at(
                    self.pick([-30, 0, 0]),
                    milliseconds=self.random.randrange(0, 400, 50),
                ),
            )
            for seq, message in enumerate(messages)
        ]

    def lines(self):
        def random_id():
            return str(self.skewed(range(1, 45)))

        countries = ['"United States"'] * 5 + [
            '"united states"',
            '"United States "',
            "\\N",
        ]
        field_factories = {
            "countries.dat": lambda: ['"Land"', "LA", "LAN"],
            "planes.dat": lambda: ['"Plane, small"', "P1", "PLN"],
            "airlines.dat": lambda: [
                random_id(),
                "Air",
                "",
                self.pick(["AA", "", "\\N"]),
                "\\N",
                "",
                "",
                "Y",
            ],
            "airports.dat": lambda: [
                random_id(),
                self.pick(["Field"] * 5 + ["\\N"]),
                "Town",
            ]
            + [
                self.pick(countries),
                "ABC",
                "ABCD",
                "-1.5",
                ".5",
                "12",
                "5.",
                "E",
                "Z",
                "a",
                "b",
            ],
            "routes.dat": lambda: [
                "AA",
                random_id(),
                "ABC",
                random_id(),
                "DEF",
                random_id(),
                "",
                "0",
                "P1",
            ],
            "Routes.dat": lambda: ["ignored"],
        }
        rows = []
        for line_id in self.random.sample(range(-100, 9000), 900):
            file_name = self.skewed(["routes.dat", *field_factories])
            fields = field_factories[file_name]()
            if self.random.random() < 0.4:
                fields[self.random.randrange(len(fields))] = self.pick(EDGE_CASE_FIELDS)
            fields = self.pick([fields] * 20 + [[], fields[1:], [*fields, ""]])
            rows.append((line_id, file_name, ",".join(fields)))
        return rows
