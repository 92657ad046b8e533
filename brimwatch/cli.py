"""Command-line interface to run the full pipeline on raw traces, view a run's dashboard, or run a single job."""

import argparse
import inspect
import logging
import sys
import textwrap
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from brimwatch import tables
from brimwatch.errors import ChangedSettingsError, ConcurrentWriteError, QualityError
from brimwatch.plans import (
    capacity,
    clusters,
    dashboards,
    forecasting,
    full_run,
    hindsight,
    incremental,
    ingestion,
    quality,
    reports,
    risk,
    sketches,
    workload,
)
from brimwatch.plans.visuals import SLICERS, VISUALS, Dashboard
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import session_builder
from brimwatch.sources.folders import OutputFolder, read_input
from brimwatch.streaming import readings, samples

_JOB_FAMILIES = {
    "The whole run": full_run,
    "Raw traces": ingestion,
    "VM workload": workload,
    "Placement and cluster workload": clusters,
    "Inventory and estimated use": capacity,
    "Forecasting": forecasting,
    "Risk and planning": risk,
    "Reviewing forecasts": hindsight,
    "Dashboard tables": dashboards,
    "Data quality": quality,
    "Old reports": reports,
    "Approximate answers": sketches,
    "Incremental loads": incremental,
    "Streams of samples": samples,
    "Streams of capacity reports": readings,
}


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the jobs in `module`: functions that take `spark` and `data_dir` first and return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_FAMILIES.values()
        for name, job in _discover_jobs(module).items()
    }


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    defaults = {
        field: default
        for field, default in asdict(DEFAULT_POLICY).items()
        if field != "strict"
    }
    if name not in defaults:
        raise argparse.ArgumentTypeError(f"choose a setting from {', '.join(defaults)}")
    value_type = type(defaults[name])
    return name, (
        tuple(filter(None, value.split(",")))
        if value_type is tuple
        else value_type(value)
    )


def _slicer(text: str) -> tuple[str, str]:
    column, _, value = text.partition("=")
    if column not in SLICERS:
        raise argparse.ArgumentTypeError(f"choose a column from {', '.join(SLICERS)}")
    return column, value


def _build_parser() -> argparse.ArgumentParser:
    policy_options = argparse.ArgumentParser(add_help=False)
    policy_options.add_argument(
        "--strict",
        action="store_true",
        help="stop at the first stage that fails validation",
    )
    policy_options.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a policy value",
    )
    save_options = argparse.ArgumentParser(add_help=False)
    save_options.add_argument(
        "--save",
        metavar="PATH",
        help="a new Parquet folder for the result; default: show its start",
    )

    parser = argparse.ArgumentParser(prog="brimwatch", description=__doc__)
    parser.set_defaults(strict=False, set=[])
    commands = parser.add_subparsers(required=True)

    run_parser = commands.add_parser(
        "run", parents=[policy_options], help="run all stages on a folder of raw traces"
    )
    run_parser.add_argument(
        "raw_dir", help="the folder with the trace files, at any depth"
    )
    run_parser.add_argument(
        "output_dir", help="the folder for tables, exports and check reports"
    )
    run_parser.add_argument(
        "--placements",
        metavar="DIR",
        help="the folder with vm_placements; default: assign clusters",
    )
    run_parser.add_argument(
        "--specs", metavar="DIR", required=True, help="the folder with cluster_specs"
    )
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse the stages that the last attempt finished",
    )
    run_parser.add_argument(
        "--stop-after", metavar="STAGE", help="the last stage to run"
    )
    run_parser.set_defaults(command=_run_stages)

    show_parser = commands.add_parser(
        "show", parents=[save_options], help="give a dashboard table of a finished run"
    )
    show_parser.add_argument(
        "visual", choices=VISUALS, metavar="visual", help=", ".join(VISUALS)
    )
    show_parser.add_argument("output_dir", help="the output folder of the run")
    show_parser.add_argument(
        "--only",
        type=_slicer,
        action="append",
        default=[],
        metavar="COLUMN=VALUE",
        help="keep just these clusters",
    )
    show_parser.set_defaults(command=_show_visual)

    job_parser = commands.add_parser(
        "job",
        parents=[policy_options, save_options],
        help="run one job on a folder of input tables",
    )
    job_parser.add_argument(
        "name", choices=get_jobs(), metavar="name", help="see the command 'jobs'"
    )
    job_parser.add_argument("data_dir", help="the folder with the input tables")
    job_parser.add_argument(
        "--output",
        metavar="DIR",
        help="the folder for the tables that the job stores, if any",
    )
    job_parser.set_defaults(command=_run_job)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=False)


def _run_stages(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()

    def read_optional_input(
        folder: str | None, table: tables.Table
    ) -> DataFrame | None:
        return read_input(spark, folder, table, verify=True) if folder else None

    placements_df = read_optional_input(arguments.placements, tables.VM_PLACEMENTS)
    specs_df = read_optional_input(arguments.specs, tables.CLUSTER_SPECS)
    run = full_run.FullRun(
        spark,
        arguments.raw_dir,
        specs_df,
        arguments.output_dir,
        arguments.policy,
        placements_df,
    )
    run.execute(arguments.resume, arguments.stop_after)
    if arguments.stop_after is None:
        Dashboard(run.output).risk_distribution().orderBy("severity").show()


def _show_visual(arguments: argparse.Namespace) -> None:
    filters = defaultdict(list)
    for column, value in arguments.only:
        filters[column].append(value)
    dashboard = Dashboard(
        OutputFolder(_get_spark_session(), arguments.output_dir), filters
    )
    _write_or_show(getattr(dashboard, arguments.visual)(), arguments.save)


def _run_job(arguments: argparse.Namespace) -> None:
    job = get_jobs()[arguments.name]
    options = {"output_dir": arguments.output, "policy": arguments.policy}
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }
    _write_or_show(
        job(_get_spark_session(), arguments.data_dir, **job_kwargs), arguments.save
    )


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "# Jobs\n\nEach job returns a table. One that is marked (s) also stores tables in its output folder."
    )
    for title, module in _JOB_FAMILIES.items():
        print(f"\n## {title} (`{module.__name__}`)\n")
        for name, job in _discover_jobs(module).items():
            marker = " (s)" if "output_dir" in inspect.signature(job).parameters else ""
            entry = " ".join([f"- `{name}`{marker}:", *inspect.getdoc(job).split()])
            print(
                textwrap.fill(
                    entry, width=100, subsequent_indent="  ", break_on_hyphens=False
                )
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success or 1 on a handled job error. Invalid arguments exit with status 2."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.policy = Policy(strict=arguments.strict, **dict(arguments.set))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("brimwatch").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        QualityError,
        FileNotFoundError,
        ChangedSettingsError,
        ConcurrentWriteError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
