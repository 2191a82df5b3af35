"""Argument definitions for the CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

from faregauge.cli import commands
from faregauge.functions.money import DEAL_THRESHOLD
from faregauge.jobs.build import MODELS
from faregauge.jobs.fare_loads import QUARTERS
from faregauge.jobs.maintenance import ROWS_PER_FILE, RETENTION_DAYS
from faregauge.jobs.snapshot_loads import WRITE_MODES
from faregauge.plans.catalog import PLANS
from faregauge.streaming.jobs import STREAM_JOBS

# Maps each argument name to its ``add_argument`` options.
Arguments = dict[str, dict[str, object]]


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise ArgumentTypeError("the time needs an offset, as in 2025-11-24T03:00Z")
    return timestamp


def _table_argument(name: str, description: str, required: bool = True) -> Arguments:
    return {name: {"required": required, "help": f"a Parquet table of {description}"}}


def _int_argument(name: str, default: int) -> Arguments:
    return {name: {"type": int, "default": default, "help": f"{default} by default"}}


_WAREHOUSE_ARGS = {
    "warehouse": {"help": "the warehouse's folder"},
    "--name": {"default": "faregauge", "help": "the prefix of its databases"},
}
_ARCHIVE_ARGS = {
    **_table_argument("--archives", "downloaded archives"),
    "--zip-files": {
        "action": "store_true",
        "help": "ARCHIVES is instead a folder of files named like sample_2025_1.zip",
    },
}
_RELEASE_ARGS = {
    "--year": {"type": int, "help": "all years by default"},
    "--quarters": {"type": int, "nargs": "+", "choices": QUARTERS, "default": QUARTERS},
}
_MESSAGE_ARGS = _table_argument("--messages", "poll responses")
_DELIVERY_ARGS = _table_argument("--deliveries", "delivered snapshots")
_THRESHOLD_ARGS = {"--threshold": {"type": Decimal, "default": DEAL_THRESHOLD}}
_APPROXIMATE_ARGS = {"--approximate": {"dest": "exact", "action": "store_false"}}
_OUTPUT_ARGS = {"--output": {"help": "a new folder for the whole result, as Parquet"}}
_TRIGGER_ARGS = {
    "--every": {"metavar": "INTERVAL", "help": "keep running, as in '5 minutes'"}
}
_FRESHNESS_LIMIT_OPTIONS = {
    "type": _hours,
    "nargs": 2,
    "metavar": ("WARN_HOURS", "ERROR_HOURS"),
}

_WAREHOUSE_COMMANDS: dict[Callable[[Namespace], int | None], Arguments] = {
    commands.load_fares: _ARCHIVE_ARGS | _RELEASE_ARGS,
    commands.load_new_files: _ARCHIVE_ARGS,
    commands.refresh_quarters: _ARCHIVE_ARGS,
    commands.import_fares: _table_argument("--fares", "raw fares"),
    commands.load_snapshots: {
        **_table_argument("--snapshots", "polled prices"),
        "--mode": {"choices": WRITE_MODES, "default": "append"},
    },
    commands.load_polls: _MESSAGE_ARGS,
    commands.compact: _int_argument("--file-rows", ROWS_PER_FILE),
    commands.expire: _int_argument("--keep-days", RETENTION_DAYS),
    commands.build: _THRESHOLD_ARGS
    | _APPROXIMATE_ARGS
    | {"--model": {"choices": MODELS}},
    commands.test: {},
    commands.refresh: {
        "--run-id": {"required": True},
        **(_ARCHIVE_ARGS | _MESSAGE_ARGS | _THRESHOLD_ARGS | _APPROXIMATE_ARGS),
    },
    commands.update_baselines: {},
    commands.stage_deliveries: _DELIVERY_ARGS,
    commands.merge_deliveries: _DELIVERY_ARGS
    | _THRESHOLD_ARGS
    | _int_argument("--batches", 1),
    commands.publish: _THRESHOLD_ARGS
    | _table_argument("--watchlist", "watches", required=False),
    commands.publish_baselines: {},
    commands.check_relationship: _OUTPUT_ARGS,
    commands.check_quartiles: _OUTPUT_ARGS | {"--allow-ties": {"action": "store_true"}},
    commands.check_freshness: {
        "--as-of": {"type": _instant, "help": "with an offset; now by default"},
        "--fare-limits": _FRESHNESS_LIMIT_OPTIONS,
        "--snapshot-limits": _FRESHNESS_LIMIT_OPTIONS,
    },
    commands.top_deals: _int_argument("--count", 20),
    commands.top_baselines: _int_argument("--count", 10),
    commands.top_routes: _int_argument("--count", 10),
    commands.search: _OUTPUT_ARGS | {"airports": {"nargs": 2}},
    commands.calendar: {
        "--as-of": {"type": date.fromisoformat, "help": "today by default"},
        **(
            _int_argument("--horizon-days", 30)
            | _int_argument("--step-days", 3)
            | _OUTPUT_ARGS
        ),
    },
    commands.catalog: _OUTPUT_ARGS,
    commands.sql: _OUTPUT_ARGS | {"query": {}},
    commands.stream: {
        "job": {"choices": STREAM_JOBS},
        "--inbox": {"required": True, "help": "the folder in which the feed lands"},
        **_TRIGGER_ARGS,
    },
    commands.alert_worker: _TRIGGER_ARGS,
}
_RUN_ARGS = {
    "plan": {"choices": PLANS, "metavar": "plan", "help": ", ".join(PLANS)},
    "data_dir": {"help": "the folder of the input tables"},
    **_OUTPUT_ARGS,
}


def build_parser(description: str) -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the selected handler as ``command``."""
    parser = ArgumentParser("faregauge", description=description)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    command_args = {
        command: _WAREHOUSE_ARGS | extra
        for command, extra in _WAREHOUSE_COMMANDS.items()
    }
    for command, arguments in {**command_args, commands.run: _RUN_ARGS}.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument, options in arguments.items():
            subparser.add_argument(argument, **options)
    return parser
