"""Command line: run a job from input tables to output tables.

    python -m keyloom.cli list
    python -m keyloom.cli run word_count --input /data/logs --output /data/out
    python -m keyloom.cli stream bank_balance --input /data/logs --output /data/out --checkpoint /shared/cp/bank

Batch jobs read ``<input>/<table>.parquet`` and write Parquet tables under
``--output``. Streaming jobs process every file available now, commit, and
stop; running them again with the same ``--checkpoint`` resumes.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from keyloom.plans import addresses, amounts, bank, colours, logs, markets, purchases, words
from keyloom.sources.logs import table_path
from keyloom.streaming import jobs, log_to_log
from keyloom.streaming.runner import batch_folders, read_log_stream

BATCH_JOBS = {
    "word_count": words.run_word_count,
    "favourite_colour": colours.run_favourite_colour,
    "colour_choice_table": colours.run_colour_choice_table,
    "bank_balance": bank.run_bank_balance,
    "bank_balance_updates": bank.run_bank_balance_changelog_json,
    "decode_transactions": bank.run_decode_transactions,
    "bank_balance_sum": amounts.run_bank_balance_sum,
    "decode_amounts": amounts.run_decode_amounts,
    "customer_address_enrich": addresses.run_customer_address_enrich,
    "address_table_snapshot": addresses.run_address_table_snapshot,
    "compact_address_changes": addresses.run_compact_address_changes,
    "decode_customer_records": addresses.run_decode_customer_records,
    "decode_market_orders": markets.run_decode_market_orders,
    "order_market_enrich": markets.run_order_market_enrich,
    "market_info_snapshot": markets.run_market_info_snapshot,
    "compact_market_info": markets.run_compact_market_info,
    "user_purchases_enrich": purchases.run_user_purchases_enrich,
    "user_profile_snapshot": purchases.run_user_profile_snapshot,
    "compact_user_profiles": purchases.run_compact_user_profiles,
    "account_statements": bank.run_account_statements,
    "colour_trend": colours.run_colour_trend,
    "stale_address_refresh": addresses.run_stale_address_refresh,
    "customer_directory": addresses.run_customer_directory,
    "late_address_repair": addresses.run_late_address_repair,
    "sales_by_segment": purchases.run_sales_by_segment,
    "table_history": logs.run_table_history,
    "log_quality_report": logs.run_log_quality_report,
}


STREAM_JOBS = ("word_count", "word_count_changelog", "favourite_colour", "favourite_colour_changelog", "bank_balance_changelog", "bank_balance", "bank_balance_sum",
               "customer_address_enrich", "market_info_snapshot", "order_market_enrich",
               "user_purchases_enrich", "land_bank_transactions", "bank_balance_log", "customer_address_log", "word_count_log",
               "favourite_colour_log", "amount_sum_log", "order_market_log", "user_purchase_log")


def _stream(name: str, spark: SparkSession, src: str, out: str, checkpoint: str, files: int | None) -> None:
    def t(table: str) -> str:
        return table_path(src, table)

    def log(table: str, binary_value: bool = False) -> DataFrame:
        return read_log_stream(spark, t(table), binary_value, files)

    runs = {
        "word_count": lambda: jobs.run_word_count_stream(spark, t("text_lines"), out, checkpoint, files),
        "word_count_changelog": lambda: jobs.run_word_count_changelog_stream(spark, t("text_lines"), out, checkpoint, files),
        "favourite_colour": lambda: jobs.run_favourite_colour_stream(spark, t("colour_lines"), out, checkpoint, files),
        "favourite_colour_changelog": lambda: jobs.run_favourite_colour_changelog_stream(
            spark, t("colour_lines"), out, checkpoint, files),
        "bank_balance_changelog": lambda: jobs.run_bank_balance_stream(spark, t("bank_transactions"), out, checkpoint, files),
        "bank_balance": lambda: jobs.run_bank_balance_resume(spark, t("bank_transactions"), out, checkpoint, files),
        "bank_balance_sum": lambda: jobs.run_bank_balance_sum_stream(spark, t("account_amounts"), out, checkpoint, files),
        "customer_address_enrich": lambda: jobs.run_customer_address_enrich_stream(
            spark, t("customer_records"), t("address_changes"), out, checkpoint, files),
        "market_info_snapshot": lambda: jobs.run_market_info_snapshot_stream(spark, t("market_info"), out, checkpoint, files),
        "order_market_enrich": lambda: jobs.run_order_market_enrich_stream(
            spark, t("market_orders"), t("market_info"), out, checkpoint, files),
        "user_purchases_enrich": lambda: jobs.run_user_purchases_enrich_stream(
            spark, t("purchase_records"), t("user_profiles"), out, checkpoint, files),
        "land_bank_transactions": lambda: jobs.run_land_bank_transactions(
            spark, t("bank_transactions"), out, checkpoint, files),
        "bank_balance_log": lambda: log_to_log.run_balance_log(
            log("bank_transactions"), batch_folders(f"{out}/log"), batch_folders(f"{out}/rejects"), checkpoint),
        "customer_address_log": lambda: log_to_log.run_customer_address_log(
            log("customer_records"), log("address_changes"), batch_folders(out), checkpoint),
        "word_count_log": lambda: log_to_log.run_word_count_log(log("text_lines"), batch_folders(out), checkpoint),
        "favourite_colour_log": lambda: log_to_log.run_favourite_colour_log(log("colour_lines"), batch_folders(out), checkpoint),
        "amount_sum_log": lambda: log_to_log.run_amount_sum_log(log("account_amounts", True), batch_folders(out), checkpoint),
        "order_market_log": lambda: log_to_log.run_order_market_log(
            log("market_orders"), log("market_info"), batch_folders(out), checkpoint),
        "user_purchase_log": lambda: log_to_log.run_user_purchase_log(
            log("purchase_records"), log("user_profiles"), batch_folders(f"{out}/left"), batch_folders(f"{out}/inner"), checkpoint),
    }
    if name not in runs:
        raise SystemExit(f"unknown streaming job {name}; try: {', '.join(sorted(runs))}")
    runs[name]()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    for command in ("run", "stream"):
        p = sub.add_parser(command)
        p.add_argument("job")
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        if command == "stream":
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("batch:", ", ".join(sorted(BATCH_JOBS)))
        print("stream:", ", ".join(sorted(STREAM_JOBS)))
        return
    spark = SparkSession.builder.appName(f"keyloom-{args.job}").getOrCreate()
    if args.command == "run":
        if args.job not in BATCH_JOBS:
            raise SystemExit(f"unknown job {args.job}; try: {', '.join(sorted(BATCH_JOBS))}")
        print(BATCH_JOBS[args.job](spark, args.input, args.output))
    else:
        _stream(args.job, spark, args.input, os.path.join(args.output, f"{args.job}_stream"), args.checkpoint,
                args.max_files_per_trigger)


if __name__ == "__main__":
    main()
