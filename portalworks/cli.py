"""Command-line interface for running jobs, loading or validating YAML datasets, and maintaining tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from portalworks.jobs import JOBS
from portalworks.operators.clean import BadValuePolicy
from portalworks.operators.diff import compare_tables
from portalworks.plans.config_checks import find_rule_violations
from portalworks.plans.custom_sources import SOURCES
from portalworks.plans.datasets import load_datasets
from portalworks.session import build_session
from portalworks.sinks.loads import compact, restore
from portalworks.sinks.table import Store, Table
from portalworks.sources.datasets import to_job_configs_df, read_declarations


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in sorted(JOBS.items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _run_job(options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    if unknown_params := [name for name, _ in options.set if name not in job_params]:
        raise SystemExit(f"{options.job} has no parameter {', '.join(unknown_params)}")
    common_kwargs = {
        "store_dir": options.store,
        "as_of": options.as_of,
        "run_times": [options.as_of],
    }
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in job_params
    }
    for name, value in options.set:
        job_kwargs[name] = (
            datetime.fromisoformat(value)
            if isinstance(job_params[name].default, datetime)
            else value
        )
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _show_report(report_df: DataFrame) -> None:
    report_df.show(report_df.count(), truncate=100)


def _load(options: argparse.Namespace) -> int:
    store = Store(build_session(), options.store)
    datasets = read_declarations(options.configs)
    policy = BadValuePolicy(options.bad_values)
    report_df = load_datasets(
        store, datasets, options.landing, registry=SOURCES, on_bad_value=policy
    )
    _show_report(report_df)
    return 0 if report_df.filter("action = 'failed'").isEmpty() else 1


def _validate(options: argparse.Namespace) -> int:
    configs_df = to_job_configs_df(build_session(), read_declarations(options.configs))
    violations_df = find_rule_violations(configs_df).join(
        configs_df.select("config_id", "package_name"), "config_id"
    )
    _show_report(
        violations_df.select("package_name", "resource_no", "rule").orderBy(
            "package_name", "resource_no", "rule"
        )
    )
    return 0 if violations_df.isEmpty() else 1


def _show_history(options: argparse.Namespace) -> int:
    runs = Table(build_session(), options.table).history()
    if not runs:
        raise SystemExit(f"There is no table at {options.table}")
    for run in runs:
        counts = f"{run.rows_read} rows, {run.rows_rejected} rejected"
        print(
            run.number,
            run.written_at,
            run.action,
            counts,
            json.dumps(run.figures),
            sep="\t",
        )
    return 0


def _restore(options: argparse.Namespace) -> int:
    restore(Table(build_session(), options.table), options.version)
    return 0


def _compare(options: argparse.Namespace) -> int:
    table = Table(build_session(), options.table)
    comparison = compare_tables(
        table.read(table.version(options.version)), table.read()
    )
    comparison.findings().show(truncate=40)
    return int(comparison.needs_update)


def _compact(options: argparse.Namespace) -> int:
    compact(Table(build_session(), options.table))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("portalworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: object, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", _list_jobs, "list the jobs")

    run_parser = add_command("run", _run_job, "run a job")
    run_parser.add_argument("job", choices=sorted(JOBS), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--store", help="folder of the published tables (default: a new, empty one)"
    )
    run_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="run time (default: now)",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )

    load_parser = add_command("load", _load, "load the datasets declared in YAML files")
    load_parser.add_argument("configs", nargs="+", help="YAML files or folders of them")
    load_parser.add_argument(
        "--landing", required=True, help="folder in which the source files have landed"
    )
    load_parser.add_argument(
        "--store", required=True, help="folder of the published tables"
    )
    load_parser.add_argument(
        "--bad-values",
        choices=[policy.value for policy in BadValuePolicy],
        default=BadValuePolicy.QUARANTINE.value,
    )

    add_command(
        "validate", _validate, "list the rules that YAML files break"
    ).add_argument("configs", nargs="+")
    add_command("history", _show_history, "show the runs of a table").add_argument(
        "table"
    )
    add_command(
        "compact", _compact, "rewrite a table as few, well-sized files"
    ).add_argument("table")

    for version_parser in (
        add_command(
            "compare",
            _compare,
            "show how a table differs from an earlier version; exit with 1 if it does",
        ),
        add_command("restore", _restore, "make an earlier version of a table current"),
    ):
        version_parser.add_argument("table")
        version_parser.add_argument("version", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("portalworks").setLevel(logging.INFO)
    return options.action(options)
