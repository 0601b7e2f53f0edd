"""A brute-force reference model of the service that processes batches and requests sequentially."""

import json
from collections import defaultdict
from datetime import UTC, datetime

from skyherald.plans.specs import load_spec_sql
from tests.support import query

SENTINEL_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)


class SequentialReferenceModel:
    """Loads a data directory's tables into memory and records every push, including empty ones."""

    def __init__(self, data_dir: str):
        def fetch_rows(sql):
            return query(data_dir, sql).to_pylist()

        self.reports = fetch_rows(load_spec_sql("usable_reports"))
        self.requests = fetch_rows(
            "SELECT DISTINCT * FROM preference_updates ORDER BY seq"
        )
        self.alerts = {
            (a["condition_id"], a["target_id"]): a for a in fetch_rows("FROM alerts")
        }
        self.followers = {
            row["id"]: row for row in fetch_rows("FROM user_subscriptions")
        }
        self.switches = {
            row["id"]: row["is_on"]
            for row in fetch_rows("FROM user_subscription_conditions")
        }
        self.reach = defaultdict(list)
        for row in fetch_rows(load_spec_sql("reach")):
            self.reach[
                row["condition_id"], row["target_id"], row["target_type"]
            ].append(row)
        self.pushes = []

    def run(self, *, with_toggles: bool) -> list[dict]:
        """Replay batches, and optionally preference changes, in time order; return non-empty pushes."""
        batches = defaultdict(list)
        for report in self.reports:
            batches[report["batch_ts"]].append(report)
        timeline = [
            ((batch_ts, 1, 0), self.merge, (reports, batch_ts))
            for batch_ts, reports in batches.items()
        ]
        if with_toggles:
            timeline += [
                ((e["changed_at"], 0, e["seq"]), self.toggle, (e,))
                for e in self._events()
            ]
        for _, handler, args in sorted(timeline, key=lambda item: item[0]):
            handler(*args)
        return [push for push in self.pushes if push["alert_count"]]

    def merge(self, reports: list[dict], now: datetime) -> None:
        sorted_reports = sorted(
            reports, key=lambda report: (report["received_at"], report["seq"])
        )
        latest_reports = {
            (report["condition_id"], report["target_id"]): report
            for report in sorted_reports
        }
        changed_keys = set()
        for key, latest_report in latest_reports.items():
            alert = self.alerts.setdefault(
                key, {**latest_report, "id": None, "is_on": None}
            )
            if alert["is_on"] != latest_report["is_on"]:
                alert.update(
                    is_on=latest_report["is_on"],
                    received_at=latest_report["received_at"],
                    updated_at=now,
                )
                changed_keys.add(key)

        keys_by_subscription = defaultdict(set)
        for key, route in self._routes():
            if self.switches[route["preference_id"]]:
                keys_by_subscription[route["user_subscription_id"]].add(key)
        for subscription_id, keys in keys_by_subscription.items():
            if keys & changed_keys:
                subscription = self.followers[subscription_id]
                cursor = subscription["pushed_at"] or SENTINEL_TIMESTAMP
                pending_keys = {
                    key for key in keys if self.alerts[key]["updated_at"] > cursor
                }
                pending_alerts = [self.alerts[key] for key in pending_keys]
                self._push(
                    "batch",
                    now,
                    subscription_id,
                    0,
                    pending_alerts,
                    len(pending_keys & changed_keys),
                )
                subscription["alerts_triggered_at"] = now
                if pending_alerts:
                    subscription["pushed_at"] = now

    def toggle(self, event: dict) -> None:
        self.switches[event["preference_id"]] = event["is_on"]
        alerts_by_subscription = defaultdict(list)
        for key, route in self._routes():
            if (
                route["preference_id"] == event["preference_id"]
                and self.alerts[key]["is_on"]
            ):
                alerts_by_subscription[route["user_subscription_id"]].append(
                    {**self.alerts[key], "is_on": event["is_on"]}
                )
        for subscription_id, alerts in alerts_by_subscription.items():
            self._push(
                "toggle", event["changed_at"], subscription_id, event["seq"], alerts, 0
            )

    def _events(self) -> list[dict]:
        preference_states = dict(self.switches)
        events = []
        for request in self.requests:
            was_on = preference_states.get(request["preference_id"])
            is_on = {"on": True, "off": False, "flip": not was_on}.get(
                request["request"], was_on
            )
            if was_on is not None and is_on != was_on:
                preference_states[request["preference_id"]] = is_on
                events.append({**request, "is_on": is_on})
        return events

    def _routes(self):
        for key, alert in self.alerts.items():
            for route in self.reach.get((*key, alert["target_type"]), []):
                yield key, route

    def _push(self, kind, push_ts, subscription_id, seq, alerts, changed_count) -> None:
        self.pushes.append(
            {
                "kind": kind,
                "push_ts": push_ts,
                "batch_ts": push_ts,
                "user_subscription_id": subscription_id,
                "seq": seq,
                "alert_count": len(alerts),
                "on_count": sum(alert["is_on"] for alert in alerts),
                "changed_count": changed_count,
                "oldest_updated_at": min(
                    (alert["updated_at"] for alert in alerts), default=None
                ),
                "content": sorted(map(_normalize_alert, alerts)),
            }
        )


def parse_push_content(alerts_json: str) -> list[tuple]:
    """Parse a push's alerts into the reference model's `content` format, which omits alert IDs."""
    alerts = json.loads(alerts_json)
    assert [a["alert_id"] for a in alerts] == sorted({a["alert_id"] for a in alerts})
    return sorted(
        _normalize_alert(
            {**alert, "updated_at": datetime.fromisoformat(alert["updated_at"])}
        )
        for alert in alerts
    )


def _normalize_alert(alert: dict) -> tuple:
    fields = ("condition_id", "target_id", "target_type", "is_on", "payload")
    return (
        *(alert[field] for field in fields),
        alert["updated_at"].astimezone(UTC).isoformat(),
    )
