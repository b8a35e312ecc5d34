"""Command-line interface for running batch and streaming jobs and showing or saving query results."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from ledgerspark.operators.alerts import Bank
from ledgerspark.plans import (
    alerts,
    backfill,
    bootstrap,
    daily,
    forecasts,
    index_audit,
    ledger,
    month_index,
    publishing,
    reports,
    scoring,
    search,
)
from ledgerspark.plans.state import CurrentTables
from ledgerspark.queries.catalog import get_all_queries
from ledgerspark.session import build_session
from ledgerspark.streaming import alerts as alert_streams
from ledgerspark.streaming import ledger as ledger_streams
from ledgerspark.streaming import search as search_streams
from ledgerspark.streaming.summaries import stream_summaries

BATCH_JOBS = {
    "backfill": backfill.run_backfill,
    "upsert-statements": ledger.upsert_statements,
    "bootstrap": bootstrap.bootstrap,
    "daily": daily.run_daily,
    "fetch-alerts": alerts.fetch_alerts,
    "append-alerts": alerts.append_alerts,
    "quarantine-messages": alerts.quarantine_messages,
    "merge-master": ledger.merge_master,
    "recategorize": ledger.recategorize,
    "features": ledger.build_features,
    "split": ledger.split_ledger,
    "score": scoring.score_ledger,
    "tune-thresholds": scoring.tune_thresholds,
    "log-anomalies": scoring.log_pending_anomalies,
    "replay-backlog": scoring.replay_backlog,
    "publish": publishing.publish_new_rows,
    "rebuild-months": publishing.rebuild_months,
    "refresh-months": publishing.refresh_stale_months,
    "export-months": publishing.export_months,
    "export-records": publishing.export_records,
    "forecast": forecasts.forecast_categories,
    "backtest-categories": forecasts.backtest_categories,
    "backtest-total": forecasts.backtest_total_spend,
    "calibrate-categories": forecasts.calibrate_category_bands,
    "calibrate-total": forecasts.calibrate_total_bands,
    "embed-records": search.embed_records,
    "embed-months": search.embed_months,
    "build-index": search.build_vector_index,
    "build-search-index": search.build_search_index,
    "search": search.search_index,
    "index-months": month_index.build_month_index,
    "update-month-index": month_index.update_month_index,
    "sync-month-index": month_index.sync_month_index,
    "audit-month-index": index_audit.audit_month_index,
    "search-month-index": month_index.search_month_index,
    "search-asked-months": month_index.search_asked_months,
    "search-months": month_index.search_month_files,
    "summarize": reports.summarize_months,
    "prepare-prompts": reports.prepare_prompts,
    "prepare-index-prompts": reports.prepare_index_prompts,
    "load-replies": reports.load_replies,
    "summarize-requests": reports.summarize_with_model,
    "narrate": reports.narrate_months,
}

STREAMING_JOBS = {
    "transactions": alert_streams.stream_transactions,
    "master": alert_streams.stream_into_master,
    "recent": alert_streams.stream_recent_transactions,
    "rescore": alert_streams.stream_rescoring,
    "publish": ledger_streams.stream_publishing,
    "publish-and-index": search_streams.stream_indexed_publishing,
    "answers": search_streams.stream_answers,
    "budgets": ledger_streams.stream_budget_status,
    "summaries": stream_summaries,
}

# Job-specific options: parameter name -> (CLI flag, type converter, help text).
_JOB_CLI_OPTIONS = {
    "bank": ("--bank-sender", Bank, "address that the alerts come from"),
    "model": ("--model", resolve_name, "language model, as module:function"),
    "encoder": ("--encoder", resolve_name, "text encoder, as module:function"),
    "source": ("--source", str, f"what is indexed: one of {', '.join(search.SOURCES)}"),
    "length": ("--vector-length", int, "number of values in a usable vector"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that schedulers see a non-zero exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerspark").setLevel(logging.INFO)
    spark = build_session(f"ledgerspark {args.command} {args.name}")
    if args.command == "query":
        result_df = args.function(spark, args.tables)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(truncate=60)
        return
    inbox_args = [args.inbox] if args.command == "stream" else []
    job_kwargs = {
        name: getattr(args, name)
        for name in _JOB_CLI_OPTIONS
        if getattr(args, name, None) is not None
    }
    raw_file_args = args.exports_have_header, args.account_id
    tables = CurrentTables(spark, args.tables, *raw_file_args, state_folder=args.folder)
    args.function(tables, args.folder, *inbox_args, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerspark", description="Card transaction analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    groups: list[tuple[str, str, dict[str, Callable]]] = [
        ("run", "run a batch job", BATCH_JOBS),
        (
            "stream",
            "work through the files that have landed in an inbox",
            STREAMING_JOBS,
        ),
        ("query", "show or save the result of a query", get_all_queries()),
    ]
    for command, description, functions in groups:
        group_parser = commands.add_parser(command, help=description)
        subparsers = group_parser.add_subparsers(
            dest="name", required=True, metavar="NAME"
        )
        for name, function in functions.items():
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(function).splitlines()[0].replace("%", "%%")
            )
            subparser.set_defaults(function=function)
            subparser.add_argument(
                "--tables", required=True, help="folder of the input tables"
            )
            if command == "query":
                subparser.add_argument(
                    "--save", help="new folder for the whole result, as Parquet"
                )
            else:
                subparser.add_argument(
                    "--folder",
                    required=True,
                    help="folder of the job's state and outputs",
                )
                subparser.add_argument(
                    "--exports-have-header",
                    action="store_true",
                    help="for exports given as plain files",
                )
                subparser.add_argument(
                    "--account-id",
                    type=int,
                    help="owner of plain files that lie in no account's folder",
                )
            for param in inspect.signature(function).parameters.values():
                if param.name in _JOB_CLI_OPTIONS:
                    flag, converter, help_text = _JOB_CLI_OPTIONS[param.name]
                    is_required = param.default is param.empty
                    subparser.add_argument(
                        flag,
                        dest=param.name,
                        type=converter,
                        required=is_required,
                        help=help_text,
                    )
            if command == "stream":
                subparser.add_argument(
                    "--inbox", required=True, help="folder in which Parquet files land"
                )
    return parser
