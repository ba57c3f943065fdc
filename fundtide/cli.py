"""Command line: run one job, the whole study, a stream or a ready-made query."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.jobs.audit import export_raw_layout, write_audit_guide
from fundtide.jobs.folder import StudyFolder
from fundtide.jobs.merge import ReportTable
from fundtide.jobs.model import score_latest, train_model
from fundtide.jobs.prepare import (
    prepare,
    prepare_archives,
    prepare_folders,
    parse_with_quarantine,
)
from fundtide.jobs.refresh import RefreshedDataset
from fundtide.jobs.report import write_charts
from fundtide.jobs.study import run_study
from fundtide.jobs.unpack import land_downloads, unpack
from fundtide.modeling.boosting import BoostingParams
from fundtide.plans.labels import HORIZON, VARIANTS, FlowLabel
from fundtide.plans.panel import build_panel
from fundtide.plans.registry import Registry
from fundtide.plans.sampling import AuditDraw
from fundtide.queries import catalog, inputs
from fundtide.schema import REPORT_FIELDS, schema_of
from fundtide.sources.archives import ARCHIVE_SCHEMA, read_report_archives
from fundtide.sources.csv_files import read_csv, write_csv
from fundtide.sources.downloads import scan_zip_folder
from fundtide.sources.monthly_table import overwrite_month_partitions
from fundtide.sources.upsert_table import DEFAULT_BUCKETS
from fundtide.streaming.archive_ingest import ArchiveIngest
from fundtide.streaming.equity_flows import DailyEquityFlows
from fundtide.streaming.fund_monitor import FundMonitor
from fundtide.streaming.latest_reports import LatestReports

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_STREAMS = {
    "archives": ArchiveIngest,
    "latest": LatestReports,
    "flows": DailyEquityFlows,
    "monitor": FundMonitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one, and show the start of its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        print(
            "\n".join(f"{name}: {query.__doc__}" for name, query in catalog().items())
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundtide").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("fundtide")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = arguments.command(spark, arguments)
    if result is not None:
        result.show(truncate=32)


def _unpack(spark: SparkSession, args: Arguments) -> DataFrame:
    """Unpack the recent report archives and the registry archives into the study's raw folders."""
    return unpack(
        *_read_downloads(spark, args),
        StudyFolder(spark, args.study).raw,
        args.as_of,
        args.months,
    )


def _land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Unpack a download folder into the study's raw folders, and tell what became of every download."""
    return land_downloads(
        args.downloads, StudyFolder(spark, args.study).raw, args.as_of, args.months
    )


def _panel(spark: SparkSession, args: Arguments) -> None:
    """Store the typed reports by file month, and the unusable lines in a quarantine table."""
    study = StudyFolder(spark, args.study)
    panel = parse_with_quarantine(
        inputs.read_raw_reports(spark, args.data), study.quarantine, "source_file"
    )
    overwrite_month_partitions(panel, study.panel)


def _prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the labelled equity dataset, from the study's raw folders unless another source is given."""
    study = StudyFolder(spark, args.study)
    label = FlowLabel(args.label, args.horizon)
    if args.data:
        return prepare(
            inputs.read_raw_reports(spark, args.data),
            Registry.read(spark, args.data),
            study,
            label,
        )
    if args.archives or args.zips:
        return prepare_archives(*_read_downloads(spark, args), study, label)
    return prepare_folders(
        *(args.folders or (study.raw.reports, study.raw.registry)), study, label
    )


def _model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on the stored dataset, and store the model, predictions, importances and metrics."""
    return train_model(
        StudyFolder(spark, args.study), _settings_from_args(BoostingParams, args)
    )


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a forecast for each equity fund's newest report, made with the stored model."""
    study = StudyFolder(spark, args.study)
    forecasts = score_latest(
        inputs.read_raw_reports(spark, args.data),
        Registry.read(spark, args.data),
        study,
    )
    write_csv(forecasts, study.forecasts)
    return read_csv(spark, study.forecasts)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the data of the seven charts."""
    return write_charts(StudyFolder(spark, args.study))


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a reproducible sample of the dataset in the layout of the published files."""
    return write_audit_guide(
        StudyFolder(spark, args.study), _settings_from_args(AuditDraw, args, "audit_")
    )


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the whole dataset in the layout of the published files, for spreadsheets."""
    study = StudyFolder(spark, args.study)
    return export_raw_layout(study.read_dataset(), study.export)


def _study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Unpack, prepare, model and audit, going on from the first unfinished stage."""
    return run_study(
        *_read_downloads(spark, args),
        StudyFolder(spark, args.study),
        args.as_of,
        args.months,
        FlowLabel(args.label, args.horizon),
        _settings_from_args(BoostingParams, args),
        _settings_from_args(AuditDraw, args, "audit_"),
    )


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a publication of reports into a stored table with one row per report."""
    if args.source == "archives":
        reports = read_report_archives(inputs.read_report_downloads(spark, args.data))
    else:
        reports = inputs.read_raw_reports(spark, args.data)
    table = ReportTable(spark, args.table)
    table.merge(build_panel(reports), args.name)
    return table.read().groupBy("action").count()


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add one new report file to a stored dataset, or without --file build it anew."""
    stored = RefreshedDataset(spark, args.table)
    reports = inputs.read_raw_reports(spark, args.data)
    registry = Registry.read(spark, args.data)
    if args.file:
        stored.append(
            reports.where(F.col("source_file") == args.file), registry, args.name
        )
    else:
        stored.rebuild(reports, registry, args.name)
    return stored.read().groupBy("added_by").count()


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a stored table up to date from the Parquet files that arrive in a folder."""
    if args.job == "flows" and not args.registry:
        raise SystemExit("The flows job needs --registry")
    registry = [Registry.read(spark, args.registry)] if args.job == "flows" else []
    job = _STREAMS[args.job](spark, args.table, *registry, buckets=args.buckets)
    schema = (
        ARCHIVE_SCHEMA
        if args.job == "archives"
        else schema_of(["line_id", *REPORT_FIELDS])
    )
    arrivals = spark.readStream.schema(schema).parquet(args.inbox)
    if args.every is None:
        return job.catch_up(arrivals)
    job.start(arrivals, processingTime=args.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query."""
    result = catalog()[args.name](spark, args.data)
    if args.out is None:
        return result
    result.write.parquet(args.out)
    return spark.read.parquet(args.out)


def _read_downloads(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    if args.zips:
        return [scan_zip_folder(spark, folder) for folder in args.zips]
    return [
        inputs.read_report_downloads(spark, args.archives),
        inputs.read_registry_downloads(spark, args.archives),
    ]


def _settings_from_args(kind: type, args: Arguments, prefix: str = ""):
    return kind(
        **{field.name: getattr(args, prefix + field.name) for field in fields(kind)}
    )


def _build_parser() -> Parser:
    parser = Parser(prog="fundtide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *options: Callable[[Parser], None]) -> Parser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for add_options in options:
            add_options(sub)
        return sub

    add(_unpack, _study_option, _download_options, _period_options)
    add(_panel, _study_option, _data_option)
    add(_prepare, _study_option, _any_source_options, _label_options)
    add(_model, _study_option, _boosting_options)
    add(_score, _study_option, _data_option)
    add(_report, _study_option)
    add(_audit, _study_option, _audit_options)
    add(_export, _study_option)
    add(
        _study,
        _study_option,
        _download_options,
        _period_options,
        _label_options,
        _boosting_options,
        _audit_options,
    )

    land = add(_land, _study_option, _period_options)
    land.add_argument(
        "--downloads",
        required=True,
        help="folder with the subfolders report and registry",
    )

    refresh = add(_refresh, _data_option, _table_option, _name_option)
    refresh.add_argument("--file", help="the source_file whose lines are new")

    merge = add(_merge, _data_option, _table_option, _name_option)
    merge.add_argument(
        "--source",
        choices=("archives", "reports"),
        default="archives",
        help="which table to merge",
    )

    stream = add(_stream, _table_option)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder in which archive rows or report lines arrive",
    )
    stream.add_argument("--registry", help="folder with the registry tables")
    stream.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="of new tables (default: %(default)s)",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query = add(_query, _data_option)
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("--out", help="new folder for the whole result, as Parquet")
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _study_option(parser: Parser) -> None:
    parser.add_argument(
        "--study", required=True, help="folder for the output of all stages"
    )


def _data_option(parser: Parser) -> None:
    parser.add_argument("--data", required=True, help="folder with the input tables")


def _table_option(parser: Parser) -> None:
    parser.add_argument(
        "--table", required=True, help="folder of the table to keep up to date"
    )


def _name_option(parser: Parser) -> None:
    parser.add_argument(
        "--name",
        required=True,
        help="name of this delivery; give the same one for a retry",
    )


def _download_options(parser: Parser) -> None:
    _add_download_sources(parser.add_mutually_exclusive_group(required=True))


def _any_source_options(parser: Parser) -> None:
    sources = parser.add_mutually_exclusive_group()
    sources.add_argument("--data", help="folder with the report and registry tables")
    sources.add_argument(
        "--folders",
        nargs=2,
        metavar=("REPORTS", "REGISTRY"),
        help="two folders of CSV files",
    )
    _add_download_sources(sources)


def _add_download_sources(sources) -> None:
    sources.add_argument(
        "--archives", help="folder with the tables of report and registry archives"
    )
    sources.add_argument(
        "--zips",
        nargs=2,
        metavar=("REPORTS", "REGISTRY"),
        help="two folders of ZIP files",
    )


def _period_options(parser: Parser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="last day (default: today)",
    )
    parser.add_argument(
        "--months", type=int, default=12, help="number of months (default: %(default)s)"
    )


def _label_options(parser: Parser) -> None:
    parser.add_argument("--label", choices=VARIANTS, default=VARIANTS[0])
    parser.add_argument(
        "--horizon",
        type=int,
        default=HORIZON,
        help="rows of flow in the label (default: %(default)s)",
    )


def _boosting_options(parser: Parser) -> None:
    _add_dataclass_options(parser, BoostingParams)


def _audit_options(parser: Parser) -> None:
    _add_dataclass_options(parser, AuditDraw, "audit_")


def _add_dataclass_options(parser: Parser, kind: type, prefix: str = "") -> None:
    for field in fields(kind):
        option = f"--{prefix}{field.name}".replace("_", "-")
        parser.add_argument(
            option,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )
