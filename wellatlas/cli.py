"""Command-line interface to list jobs, run a single job, or run the full ETL pipeline."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wellatlas.catalog import all_jobs
from wellatlas.jobs.etl import STAGES, LiveInputs, run_etl
from wellatlas.jobs.intake import ingest_csv_files
from wellatlas.plans.targets import RESPONDENTS
from wellatlas.session import build_session
from wellatlas.sinks.jdbc_store import JdbcStore


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wellatlas").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "etl":
        job = run_etl
        source = LiveInputs(args.csv, args.service, None, args.multi_line)
    elif args.command == "ingest":
        job = partial(ingest_csv_files, multi_line=args.multi_line)
        source = args.csv
    else:
        job, source = all_jobs()[args.job], args.data_dir
    options = _build_job_options(spark, args)
    try:
        inspect.signature(job).bind(spark, source, **options)
    except TypeError as exc:
        parser.error(f"This job does not fit the options: {exc}")
    _output_result(job(spark, source, **options), args)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output-dir", help="where the job keeps its files and tables"
    )
    common_parser.add_argument(
        "--save-result", metavar="NEW_DIR", help="save the returned rows too"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    common_parser.add_argument(
        "--start-at", choices=STAGES, help="reuse the files of earlier stages"
    )
    common_parser.add_argument(
        "--load-id", help="name the load, so that it can be restarted safely"
    )
    common_parser.add_argument(
        "--jdbc-url", help="load this database instead of Parquet tables"
    )
    common_parser.add_argument(
        "--jdbc-properties", type=Path, metavar="FILE", help="the login, as JSON"
    )
    common_parser.add_argument(
        "--optional",
        nargs="+",
        choices=RESPONDENTS.required,
        metavar="COLUMN",
        help="load respondents even if these columns are missing",
    )
    common_parser.add_argument(
        "--with-metrics", action="store_true", help="save descriptive reports too"
    )

    csv_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    csv_parser.add_argument("csv", metavar="SURVEY_CSV")
    csv_parser.add_argument(
        "--single-line",
        dest="multi_line",
        action="store_false",
        help="no field holds a line break, so the files are split and read without a shuffle",
    )

    parser = argparse.ArgumentParser(prog="wellatlas", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job on stored input tables"
    )
    run_parser.add_argument("job", choices=list(all_jobs()), metavar="JOB")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument(
        "--service-url", help="the indicator service, for jobs that download"
    )
    etl_parser = subparsers.add_parser(
        "etl", parents=[csv_parser], help="run the whole flow on live inputs"
    )
    etl_parser.add_argument("service", metavar="SERVICE_URL")
    subparsers.add_parser(
        "ingest", parents=[csv_parser], help="check and type raw survey CSV files"
    )
    return parser


def _build_job_options(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    forwarded_args = (
        "output_dir",
        "start_at",
        "load_id",
        "service_url",
        "with_metrics",
    )
    options = {
        name: value for name in forwarded_args if (value := getattr(args, name, None))
    }
    if args.optional:
        options["required"] = [
            c for c in RESPONDENTS.required if c not in args.optional
        ]
    if args.jdbc_url:
        properties_path = args.jdbc_properties
        properties = (
            json.loads(properties_path.read_text(encoding="utf-8"))
            if properties_path
            else {}
        )
        options["store"] = JdbcStore(spark, args.jdbc_url, properties)
    return options


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save_result:
        result_df.write.parquet(args.save_result)
        result_df = result_df.sparkSession.read.parquet(args.save_result)
    if args.show:
        result_df.show(args.show, truncate=40)
