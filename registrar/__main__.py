"""Run one job from the command line.

    python -m registrar <job> --tables <folder> [--out <folder>] [--show N]
    spark-submit --py-files registrar.zip -m registrar ...   (or a one-line script)

``--out`` is where a run job keeps its outputs and state: with the same folder, the next
call goes on where the last one ended. Other jobs write their result there as Parquet. The
number of result rows is printed.
"""

from __future__ import annotations

import argparse
import inspect

from registrar.plans import files, index_log, pages, register, reports, routing, runs, streams
from registrar.session import build_session

JOBS = {
    "unique_licenses": index_log.dedup_first,
    "duplicate_audit": index_log.duplicate_audit_run,
    "merge_dedupe": index_log.merge_dedupe_run,
    "detail_records": pages.detail_parse,
    "listing_items": pages.listing_items_anchored,
    "extractor_disagreements": pages.extractor_disagreements,
    "page_quality": routing.page_quality,
    "capture_gaps": routing.capture_gaps,
    "run_quality": routing.run_quality_summary,
    "recapture_worklist": reports.recapture_worklist,
    "register_tenure": reports.register_tenure,
    "certificate_status": reports.certificate_status,
    "specialist_coverage": reports.specialist_coverage,
    "practice_places": reports.practice_place_directory,
    "reconciliation": reports.register_reconciliation,
    "snapshot_upsert": routing.snapshot_upsert,
    "snapshot_month_diff": routing.snapshot_month_diff,
    "profile_changes": routing.profile_changes,
    "run_ledger": routing.run_ledger,
    "index_repair": runs.index_repair_run,
    "index_az": runs.index_az_run,
    "license_file_detail": runs.license_file_detail_run,
    "detail_scrape": runs.detail_scrape_run,
    "flat_export": runs.flat_export_run,
    "end_to_end": runs.registry_end_to_end,
    "monthly_register": register.monthly_register_run,
    "profile_history": register.profile_history,
    "stage_funnel": runs.stage_funnel,
    "snapshot_store": files.stored_snapshot,
    "stream_listing": streams.stream_index_ingest,
    "stream_detail": streams.stream_detail_ingest,
    "stream_unique_licenses": streams.stream_unique_licenses,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="registrar", description="Run one register job over a tables folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="state folder of a run job, or where to write another job's result")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = build_session()
    job = JOBS[args.job]
    keeps_state = "out" in inspect.signature(job).parameters
    result = job(spark, args.tables, out=args.out) if keeps_state else job(spark, args.tables)
    if args.out and not keeps_state:
        result.write.mode("errorifexists").parquet(args.out)
        result = spark.read.parquet(args.out)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
