"""Risk scores, recapture gaps and suspect lists for health-plan members, on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.options import RunOptions
from riskloom.plans.build import Strictness, Warehouse, build_marts
from riskloom.plans.claim_lines import ClaimLineTable
from riskloom.plans.flat_file_scoring import assign_hccs
from riskloom.plans.marts import MARTS, TABLES
from riskloom.plans.publishing import CheckFailed
from riskloom.plans.refresh import MonthlyScoreTable
from riskloom.plans.staging import stage_core_tables
from riskloom.quality.parity import BY_DESCRIPTION, BY_PAIR, check_official_parity
from riskloom.queries import (
    jobs,
    models,
    presets,
    quality,
    recapture,
    reports,
    risk,
    staging,
    streams,
    suspecting,
)
from riskloom.session import start_session
from riskloom.sources.flat_files import read_official_scores, write_flat_files
from riskloom.sources.inputs import Inputs
from riskloom.sources.snapshots import DEFAULT_VERSION, ValueSetStore, write_snapshot
from riskloom.sources.tables import Table
from riskloom.sources.value_sets import ValueSets
from riskloom.streaming.claim_feed_monitor import ClaimFeedMonitor
from riskloom.streaming.gap_worklist import GapWorklistStream
from riskloom.streaming.hcc_capture import HccCaptureStream
from riskloom.streaming.hcc_history import HccHistoryStream
from riskloom.streaming.kidney_suspects import KidneySuspectStream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        jobs,
        staging,
        risk,
        recapture,
        suspecting,
        quality,
        reports,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "hcc-history": HccHistoryStream,
    "hcc-capture": HccCaptureStream,
    "gap-worklist": GapWorklistStream,
    "kidney-suspects": KidneySuspectStream,
    "claim-feed-monitor": ClaimFeedMonitor,
}

_PREVIEW_ROWS = 100


def _show(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=False)


def _read_value_sets(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    return (
        ValueSetStore(spark, args.value_sets).read(args.version)
        if args.value_sets
        else {}
    )


def _inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    return Inputs(spark, args.input, **_read_value_sets(spark, args))


def _options(args: argparse.Namespace) -> RunOptions:
    return RunOptions(
        **{field.name: getattr(args, field.name) for field in fields(RunOptions)}
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, test and publish the risk, recapture and suspect marts."""
    warehouse = Warehouse(spark, args.output, args.prefix, args.partition_by_year)
    build = build_marts(
        _inputs(spark, args),
        warehouse,
        _options(args),
        args.only,
        args.resume,
        args.strictness,
    )
    _show(
        warehouse.test_report().read().orderBy("outcome", "relation_name", "test_name")
    )
    _show(build.check_report())
    _show(build.summary())


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the nine staged inputs, and count the rows kept from each feed."""
    _show(
        stage_core_tables(_inputs(spark, args), args.output).orderBy(
            "table_name", "data_source"
        )
    )


def _refresh_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish monthly scores, or bring published ones up to date with newly loaded claims."""
    score_table = MonthlyScoreTable(spark, args.output)
    if score_table.scores.latest() is None:
        score_table.publish(_inputs(spark, args), args.cutoff)
    else:
        changes_df = score_table.refresh(_inputs(spark, args), args.cutoff)
        _show(
            changes_df.groupBy("payment_year", "change_type")
            .count()
            .orderBy("payment_year", "change_type")
        )


def _merge_claims(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the input's claims, as one delivery, into a table of current claim lines."""
    ClaimLineTable(spark, args.output).apply(_inputs(spark, args)["medical_claims"])


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current as files arrive in the input."""
    job = STREAMS[args.name](
        _inputs(spark, args), args.output, _options(args), args.files_per_batch
    )
    job.start(args.every).awaitTermination()


def _release_value_sets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the input's value sets as a versioned snapshot of CSV files."""
    write_snapshot(_inputs(spark, args), args.output, args.version)


def _load_value_sets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit one version of the snapshots in the input folder, and load it into typed tables."""
    ValueSetStore(spark, args.output).load(args.input, args.version, args.strict)


def _export_flat_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write patients and diagnoses as CSV files in the regulator's layout."""
    inputs = _inputs(spark, args)
    write_flat_files(inputs["patients"], inputs["diagnoses"], args.output)


def _assign_hccs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign V28 HCCs to the beneficiaries of CSV files in the regulator's layout."""
    hccs_df = assign_hccs(
        spark, args.files, ValueSets(_inputs(spark, args)), args.payment_year
    )
    Table(spark, args.output).replace(hccs_df)


def _check_parity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the cohort that went through the regulator's software, and compare with that software's output."""
    inputs = _inputs(spark, args)
    if args.scores:
        interactions = dict(pair.split("=", 1) for pair in args.interaction)
        inputs = inputs.replacing(
            official_scores=read_official_scores(spark, args.scores, interactions)
        )
    parity_df = check_official_parity(
        inputs,
        args.payment_year,
        interaction=BY_DESCRIPTION if args.scores else BY_PAIR,
    )
    _show(
        Table(spark, args.output)
        .replace(parity_df)
        .groupBy("verdict")
        .count()
        .orderBy("verdict")
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them to a new Parquet folder."""
    with presets.running_with(_options(args), **_read_value_sets(spark, args)):
        result_df = QUERIES[args.name](spark, args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _build_location_parser(needs_output: bool = True) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--input", required=True, help="folder with one <table>.parquet per input table"
    )
    parser.add_argument("--output", required=needs_output, help="location to write to")
    parser.add_argument(
        "--value-sets", help="take the value sets from this output of load-value-sets"
    )
    parser.add_argument(
        "--version", default=DEFAULT_VERSION, help="version of the value sets"
    )
    return parser


def _build_options_parser(defaults: RunOptions) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--payment-year",
        type=int,
        default=defaults.payment_year,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=defaults.as_of,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--no-claims",
        dest="claims",
        action="store_false",
        help="there are no claims feeds",
    )
    parser.add_argument(
        "--no-clinical",
        dest="clinical",
        action="store_false",
        help="there are no clinical feeds",
    )
    parser.add_argument(
        "--chronic-list",
        default=defaults.chronic_list,
        help="the code set of chronic HCCs",
    )
    parser.add_argument(
        "--use-supplied-hccs",
        action="store_true",
        help="add supplied_hccs to the evidence",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[8]'; leave out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    location_parser = _build_location_parser()
    options_parser = _build_options_parser(RunOptions())

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    build = add_command("build", _build, location_parser, options_parser)
    build.add_argument("--prefix", default="", help="put before each mart's name")
    build.add_argument(
        "--partition-by-year",
        action="store_true",
        help="split large tables by payment year",
    )
    build.add_argument(
        "--only",
        nargs="+",
        default=(),
        choices=[*MARTS, *TABLES],
        metavar="MART_OR_TABLE",
    )
    build.add_argument(
        "--resume", action="store_true", help="keep tables that a like run has finished"
    )
    build.add_argument(
        "--strictness", type=Strictness, choices=Strictness, default=Strictness.STANDARD
    )

    refresh = add_command("refresh-scores", _refresh_scores, location_parser)
    refresh.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="use rows loaded before this UTC time",
    )

    stream = add_command("stream", _stream, location_parser, options_parser)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '10 minutes'; default: catch up and stop",
    )
    stream.add_argument("--files-per-batch", type=int)

    assign = add_command("assign-hccs", _assign_hccs, location_parser)
    assign.add_argument(
        "--files", required=True, help="folder with beneficiaries/ and diagnoses/"
    )
    assign.add_argument("--payment-year", type=int, required=True)

    parity = add_command("check-parity", _check_parity, location_parser)
    parity.add_argument("--payment-year", type=int, required=True)
    parity.add_argument(
        "--scores", help="the software's CSV output; default: the table official_scores"
    )
    parity.add_argument(
        "--interaction",
        action="append",
        default=[],
        metavar="COLUMN=FACTOR_DESCRIPTION",
    )

    load = add_command("load-value-sets", _load_value_sets, location_parser)
    load.add_argument(
        "--strict", action="store_true", help="load nothing if the audit finds an error"
    )

    add_command("stage", _stage, location_parser)
    add_command("merge-claims", _merge_claims, location_parser)
    add_command("release-value-sets", _release_value_sets, location_parser)
    add_command("export-flat-files", _export_flat_files, location_parser)

    query = add_command(
        "query",
        _query,
        _build_location_parser(needs_output=False),
        _build_options_parser(presets.DEFAULT_OPTIONS),
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit status 1 if the inputs or options are invalid or a data test fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        args.run(start_session(args.master), args)
    except (CheckFailed, FileNotFoundError, ValueError) as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    return 0
