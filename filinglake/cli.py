"""Run a job, a stream or a query on a lake.

A job prints its summary to stdout as one line of JSON, and any report, such as a price load plan, to stderr. The exit
status is 1 if any rows failed and 2 if the configuration is invalid.
"""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from filinglake import queries
from filinglake.functions.paths import Layout
from filinglake.jobs import (
    daily,
    facts,
    filings,
    pdfs,
    prices,
    publish,
    ratios,
    schedule,
    scoring,
    statements,
    texts,
)
from filinglake.session import build_session
from filinglake.sources.lake import Lake
from filinglake.streaming import filings as filing_streams
from filinglake.streaming import prices as price_streams
from filinglake.streaming import statements as statement_streams
from filinglake.streaming.runner import TriggerConfig

JOBS = {
    "daily": daily.daily_run,
    "run-due-polls": schedule.run_due_polls,
    "run-due-deliveries": schedule.run_due_deliveries,
    "fetch-filings": filings.fetch_filings,
    "download-pdfs": pdfs.download_pdfs,
    "extract-statements": statements.extract_statements,
    "assess-headlines": texts.assess_headlines,
    "analyse-filings": texts.analyse_filings,
    "load-prices": prices.load_prices,
    "calculate-ratios": ratios.calculate_ratios,
    "catch-up-filings": filings.catch_up_filings,
    "split-feed": filings.split_feed,
    "refresh-ticker-cache": filings.refresh_ticker_cache,
    "compact-filings": filings.compact_filings,
    "reclassify-sectors": filings.reclassify_sectors,
    "check-pdfs": pdfs.check_pdfs,
    "split-prose": pdfs.split_prose,
    "resume-extractions": statements.resume_extractions,
    "correct-statements": statements.correct_statements,
    "sync-facts": facts.sync_facts,
    "update-statement-uris": statements.update_statement_uris,
    "import-statement-files": statements.import_statement_files,
    "import-facts": statements.import_facts,
    "requeue-assessments": texts.requeue_assessments,
    "retry-assessments": texts.retry_assessments,
    "import-bars": prices.import_bars,
    "merge-price-corrections": prices.merge_price_corrections,
    "compact-prices": prices.compact_prices,
    "recompute-ratios": ratios.recompute_ratios,
    "backfill-ratios": ratios.backfill_ratios,
    "list-stale-ratios": ratios.list_stale_ratios,
    "refresh-stale-ratios": ratios.refresh_stale_ratios,
    "publish-features": publish.publish_features,
    "publish-snapshot": publish.publish_snapshot,
    "report-backlog": publish.report_backlog,
    "rewrite-table": publish.rewrite_table,
    "tidy-tables": publish.tidy_tables,
    "list-bucket": publish.list_bucket,
    "score-price-direction": scoring.score_price_direction,
    "label-news": scoring.label_news,
    "label-filings": scoring.label_filings,
}

STREAMS = {
    "stream-filings": filing_streams.ingest_filings,
    "stream-price-trends": filing_streams.track_price_trends,
    "stream-news-counts": filing_streams.track_news_counts,
    "stream-prices": price_streams.append_prices,
    "stream-latest-prices": price_streams.track_latest_prices,
    "stream-documents": statement_streams.extract_documents,
    "stream-statement-ratios": statement_streams.track_statement_ratios,
    "stream-readiness": statement_streams.track_readiness,
}


def _resolve_callable(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# argparse options by parameter name. Each command exposes those its function accepts, with the function's defaults.
CLI_OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "help": "the last day to load prices for; today unless given",
    },
    "run_id": {
        "help": "names the run; a run that is started again under its id resumes"
    },
    "reread": {
        "action": "store_true",
        "help": "open all landed files, also those that earlier runs have read",
    },
    "lookback_hours": {
        "type": int,
        "help": "how long before its poll a record may have been filed",
    },
    "memory": {
        "help": 'for how long at most a stream remembers the reports it has seen, such as "7 days"'
    },
    "lookback_days": {
        "type": int,
        "help": "how many days of news before a filing are assessed",
    },
    "forms": {"help": "form types, separated by commas; empty for all"},
    "watchlist": {"help": "tickers, separated by commas; empty for all"},
    "limit": {"type": int, "help": "how many of the newest filings to take; 0 for all"},
    "model": {
        "type": _resolve_callable,
        "metavar": "MODULE:NAME",
        "help": "a BatchModel, or a function of one request",
    },
    "pdf_reader": {
        "type": _resolve_callable,
        "metavar": "MODULE:NAME",
        "help": "the same, from a PDF's bytes to its text",
    },
    "time_limit": {
        "type": float,
        "metavar": "SECONDS",
        "help": "how long one call of a model or reader may take",
    },
    "passage_chars": {
        "type": int,
        "help": "the most characters of prose in one passage",
    },
    "split": {
        "type": date.fromisoformat,
        "help": "learn from what was known before this day and score the rest",
    },
    "reuse": {
        "action": "store_true",
        "help": "score with the model that was saved last",
    },
    "match_tags": {
        "action": "store_true",
        "help": "let companies' own tags fill in for missing standard ones",
    },
    "publish": {
        "action": "store_true",
        "help": "make the result the ratio table's current version",
    },
    "most_folders": {
        "type": int,
        "help": "how many folders a table may have before it is rewritten",
    },
    "table": {"help": "the name of a table"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filinglake").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    result = args.function(_lake(spark, args), **_settings(args))
    for line in result.report.lines() if result.report else ():
        print(line, file=sys.stderr)
    print(json.dumps(result.summary))
    return 1 if result.summary["failed"] else 0


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    args.function(
        _lake(spark, args),
        TriggerConfig(args.files_per_batch, args.interval),
        **_settings(args),
    ).awaitTermination()
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = queries.get_query_registry()[args.name](spark, args.lake)
    if args.to:
        result_df.write.parquet(args.to)
    else:
        result_df.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filinglake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in JOBS.items():
        _add_command(subparsers, name, function).set_defaults(run=_run_job)
    for name, function in STREAMS.items():
        subparser = _add_command(subparsers, name, function)
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files that one micro-batch reads",
        )
        subparser.add_argument(
            "--interval",
            help='keep running and look for files this often, such as "1 minute"',
        )
        subparser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query",
        help="Show or save the result of a ready-made query; the lake is not changed.",
    )
    query_parser.add_argument(
        "name",
        choices=sorted(queries.get_query_registry()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("lake", help="the lake's folder")
    query_parser.add_argument(
        "--to",
        metavar="FOLDER",
        help="a new folder to write the whole result to, as Parquet",
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    subparser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name in CLI_OPTIONS:
            is_required = parameter.default is parameter.empty
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                required=is_required,
                **CLI_OPTIONS[parameter.name],
            )

    storage_group = subparser.add_argument_group("where things are")
    storage_group.add_argument("lake", help="the lake's folder")
    storage_group.add_argument(
        "--output",
        metavar="FOLDER",
        help="leave the lake as it is and write all changes here",
    )
    storage_group.add_argument(
        "--at",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="an input, table or bucket's place",
    )
    storage_group.add_argument(
        "--pack",
        action="store_true",
        help="store new bucket objects as table rows, not as files",
    )
    storage_group.add_argument(
        "--lister",
        type=_resolve_callable,
        metavar="MODULE:FUNCTION",
        help="lists a store from any name on",
    )
    for field in fields(Layout):
        flag = (
            "--"
            + field.name.replace("_", "-")
            + ("" if field.name == "uri_prefix" else "-folder")
        )
        storage_group.add_argument(
            flag, dest=field.name, default=field.default, metavar=field.default
        )
    return subparser


def _lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    layout = Layout(
        **{field.name: getattr(args, field.name) for field in fields(Layout)}
    )
    storage_options = {"layout": layout, "pack": args.pack, "lister": args.lister}
    return Lake(
        spark, args.lake, output=args.output, locations=dict(args.at), **storage_options
    )


def _settings(args: argparse.Namespace) -> dict:
    return {name: value for name, value in vars(args).items() if name in CLI_OPTIONS}
