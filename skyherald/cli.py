"""Run a plan on a folder of tables, or set up and operate an alert service."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from skyherald.jobs import delivery, followers, ingest, names, setup, toggles
from skyherald.jobs.clock import wall_time
from skyherald.plans.registry import PLANS
from skyherald.schemas import FEEDS
from skyherald.session import start_session
from skyherald.sources.store import Store, Transaction, UnknownTableError
from skyherald.streaming.service import IngestService


def list_plans(_: argparse.Namespace) -> None:
    """List the plans."""
    for name, plan in PLANS.items():
        print(f"{name}: {inspect.getdoc(plan)}")


def run_plan(args: argparse.Namespace) -> None:
    """Run a plan, and show or save its result."""
    plan = PLANS[args.plan]
    settings = dict(_parse_plan_setting(plan, setting) for setting in args.settings)
    result = plan(_create_session(args), args.data_dir, **settings)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def bootstrap(args: argparse.Namespace) -> None:
    """Initialize a store from the five source CSV files and the default rules."""
    setup.bootstrap(
        _create_session(args),
        args.source,
        args.store,
        args.at or wall_time(),
        country=args.country,
    )


def enroll(args: argparse.Namespace) -> None:
    """Add user subscriptions (id, user_id, subscription_id) from a Parquet input."""
    store = _store(args)
    store.run(
        lambda tx: followers.enroll(
            tx, tx.spark.read.parquet(args.source), args.at or wall_time()
        )
    )


def admit(args: argparse.Namespace) -> None:
    """Create user subscriptions with new ids from a Parquet input of requests (user_id, subscription_id)."""
    store = _store(args)
    outcomes = store.run(
        lambda tx: followers.process_subscription_requests(
            tx, tx.spark.read.parquet(args.source), args.at or wall_time()
        )
    )
    outcomes.groupBy("outcome").count().show()


def remove(args: argparse.Namespace) -> None:
    """Delete the user subscriptions whose ids are listed in a Parquet input."""
    _store(args).run(
        lambda tx: followers.remove_subscribers(tx, tx.spark.read.parquet(args.source))
    )


def swap(args: argparse.Namespace) -> None:
    """Replace the reference data, flights and targets from a new set of the five source CSV files."""
    _store(args).run(
        lambda tx: setup.replace_schedule(tx, args.source, args.at or wall_time())
    )


def merge(args: argparse.Namespace) -> None:
    """Merge a Parquet input of reports as a single batch, and push to the affected subscribers."""

    def merge_and_push(tx: Transaction) -> None:
        ingest.stage_reports(
            tx, tx.spark.read.schema(FEEDS[names.STAGING]).parquet(args.source)
        )
        ingest.publish_and_push(
            tx, ingest.merge_staged(tx, args.at), ingest.read_audience(tx)
        )

    _store(args).run(merge_and_push)


def switch(args: argparse.Namespace) -> None:
    """Apply a Parquet input of preference updates, and push the resulting retractions and replays."""

    def apply_updates(tx: Transaction) -> None:
        requests = tx.spark.read.schema(FEEDS[names.REQUESTS]).parquet(args.source)
        toggles.apply_and_push(tx, requests)

    _store(args).run(apply_updates)


def refresh_targets(args: argparse.Namespace) -> None:
    """Rebuild the subscription targets to exclude landed flights from fan-out."""
    _store(args).run(lambda tx: setup.rebuild_targets(tx, args.at or wall_time()))


def fetch(args: argparse.Namespace) -> None:
    """Push pending alerts to all user subscriptions, or to those matching a filter."""

    def push_alerts(tx: Transaction) -> None:
        delivery.push_pending(
            tx, ingest.read_audience(tx), args.at, args.where, args.page_size
        )

    _store(args).run(push_alerts)


def call(args: argparse.Namespace) -> None:
    """Push pending alerts to one user subscription, and print the JSON payload."""
    print(_store(args).run(lambda tx: delivery.fetch_one(tx, args.id, args.at)))


def recover(args: argparse.Namespace) -> None:
    """Push pending alerts to user subscriptions that missed a notification."""
    _store(args).run(
        lambda tx: delivery.recover_missed(tx, ingest.read_audience(tx), args.at)
    )


def live(args: argparse.Namespace) -> None:
    """Stream reports and preference updates from the store's inboxes until SIGINT or SIGTERM."""
    with IngestService(_store(args), targets_as_of=args.at) as service:
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        print(
            f"watching {service.reports.folder} and {service.requests.folder}",
            flush=True,
        )
        while service.is_running and not stop_event.wait(1):
            pass


def show(args: argparse.Namespace) -> None:
    """Show one of the store's tables or logs."""
    _store(args).read(args.table).filter(args.where).show(truncate=100)


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyherald").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except UnknownTableError as error:
        raise SystemExit(f"skyherald: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyherald", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        *positional_args: str,
        with_timestamp: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        if with_timestamp:
            subparser.add_argument(
                "--at", type=_moment, help="default: when the step runs"
            )
        return subparser

    add_command("plans", list_plans)
    run_parser = add_command("run", run_plan)
    run_parser.add_argument("plan", choices=PLANS, metavar="plan")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="spans are in seconds"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )
    add_command(
        "bootstrap", bootstrap, "store", "source", with_timestamp=True
    ).add_argument("--country", default=setup.HOME_COUNTRY)
    add_command("enroll", enroll, "store", "source", with_timestamp=True)
    add_command("admit", admit, "store", "source", with_timestamp=True)
    add_command("remove", remove, "store", "source")
    add_command("swap", swap, "store", "source", with_timestamp=True)
    add_command("merge", merge, "store", "source", with_timestamp=True)
    add_command("switch", switch, "store", "source")
    add_command("targets", refresh_targets, "store", with_timestamp=True)
    fetch_parser = add_command("fetch", fetch, "store", with_timestamp=True)
    fetch_parser.add_argument("--where", help="a SQL filter")
    fetch_parser.add_argument(
        "--page-size", type=int, help="write pages of so many alerts to outbox_pages"
    )
    add_command("call", call, "store", with_timestamp=True).add_argument("id", type=int)
    add_command("recover", recover, "store", with_timestamp=True)
    add_command("live", live, "store", with_timestamp=True)
    add_command("show", show, "store", "table").add_argument(
        "--where", default="true", help="a SQL filter"
    )
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    return start_session(args.master, dict(pair.split("=", 1) for pair in args.conf))


def _store(args: argparse.Namespace) -> Store:
    return Store(_create_session(args), args.store)


def _moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_plan_setting(plan: Callable, setting: str) -> tuple[str, object]:
    """Parse NAME=VALUE into a keyword argument for `plan`, inferring the type from its default."""
    name, _, raw_value = setting.partition("=")
    defaults = plan.__kwdefaults__ or {}
    if name not in defaults:
        raise SystemExit(
            f"{plan.__name__} takes no {name!r}; it takes {sorted(defaults)}"
        )
    match defaults[name]:
        case datetime():
            return name, _moment(raw_value)
        case timedelta():
            return name, timedelta(seconds=float(raw_value))
        case str() | None:
            return name, raw_value
        case _:
            return name, json.loads(raw_value)
