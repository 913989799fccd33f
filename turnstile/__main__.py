"""Run one job over a folder of tables, or the validator service, from the command line.

    python -m turnstile JOB FOLDER [--out PATH] [--show N] [--master URL]
    python -m turnstile serve --source LOCATION --hours PATH --target LOCATION
                              --checkpoint PATH [--audit PATH] [--fmt FORMAT]
                              [--interval TIME] [--once]

With ``--out`` the result is written there as Parquet; otherwise ``--show``
rows (20 by default) are printed. ``python -m turnstile --list`` names the jobs.

    python -m turnstile publish --files FOLDER --topic LOCATION [--fmt FORMAT]

``publish`` reads the event files under ``--files`` line by line, drops blank
lines, trims the rest and appends them with null keys to the ``visit-events``
topic at ``--topic`` (a folder of record files, or a broker list with
``--fmt kafka``).

    python -m turnstile merge --target FOLDER

``merge`` copies the many small files that the service left in its outputs into few
large ones, while both the service and readers go on.

``serve`` runs the validator service: it follows the ``visit-events`` topic at
``--source`` (a folder of record files, or a broker list with ``--fmt kafka``),
validates every record against the opening hours at ``--hours`` and routes it
to the outputs at ``--target``, with progress in ``--checkpoint``. It runs until
stopped; ``--once`` processes what is there and exits.
"""

from __future__ import annotations

import argparse
import sys

from turnstile.plans import landing, messages, streams, timetable, trips, visits
from turnstile.session import build_session

JOBS = {
    **{name: getattr(visits, name) for name in (
        "parse_visits", "validate_visits", "route_visits", "audit_visits", "encode_visits",
        "visits_outside_hours", "visit_status_batch", "backfill_visit_window",
        "validate_lines_lenient", "status_corrections", "reject_rate_by_location",
        "routing_counts_by_hour", "reject_counts_by_device", "unknown_locations",
        "near_miss_locations", "strict_lenient_disagreements", "malformed_visit_records",
        "duplicate_visit_records", "late_visit_records",
    )},
    **{name: getattr(messages, name) for name in (
        "decode_visits", "audit_from_outputs", "revalidate_dead_letters",
        "output_messages_by_day", "write_routed_messages", "stale_accepted_messages",
    )},
    **{name: getattr(landing, name) for name in (
        "load_visit_files", "file_line_counts", "malformed_file_lines",
        "partner_files_lenient", "startup_load_and_validate",
    )},
    **{name: getattr(timetable, name) for name in ("build_timetable", "timetable_anomalies")},
    **{name: getattr(streams, name) for name in (
        "visit_status_stream", "read_visit_stream", "decode_dead_letter_stream",
        "lenient_import_stream", "last_seen_places",
        "deduplicated_visit_stream", "device_stays_stream",
    )},
    **{name: getattr(trips, name) for name in (
        "trip_flows", "reconcile_outputs", "visits_lost_at_midnight", "repair_misspelt_visits",
        "peak_presence_by_place", "suggest_opening_hours",
    )},
}


def publish(argv: list[str]) -> int:
    """Load a landing folder of event files into the input topic."""
    from turnstile.sources.landing import read_event_lines
    from turnstile.sources.topics import publish_events

    parser = argparse.ArgumentParser(prog="python -m turnstile publish")
    parser.add_argument("--files", required=True, help="folder of event files")
    parser.add_argument("--topic", required=True, help="topic folder, or broker list with --fmt kafka")
    parser.add_argument("--fmt", default="parquet", help="parquet (default) or kafka")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    publish_events(read_event_lines(spark, args.files), args.topic, fmt=args.fmt)
    return 0


def merge(argv: list[str]) -> int:
    """Merge the small files of the service's outputs."""
    from turnstile.sources.merged_outputs import merge_outputs

    parser = argparse.ArgumentParser(prog="python -m turnstile merge")
    parser.add_argument("--target", required=True, help="outputs folder of the service")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    print(f"{merge_outputs(build_session(master=args.master), args.target)} batches merged")
    return 0


def serve(argv: list[str]) -> int:
    """Run the validator service until it is stopped (or once, with ``--once``)."""
    from turnstile.operators.timetable import build_timetable, index_timetable
    from turnstile.sources.topics import read_event_stream
    from turnstile.streaming.visit_stream import start_visit_status_stream

    parser = argparse.ArgumentParser(prog="python -m turnstile serve")
    parser.add_argument("--source", required=True, help="topic folder, or broker list with --fmt kafka")
    parser.add_argument("--hours", required=True, help="opening hours table (Parquet)")
    parser.add_argument("--target", required=True, help="outputs folder, or broker list with --fmt kafka")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--audit", help="audit table folder")
    parser.add_argument("--fmt", default="parquet", help="parquet (default) or kafka")
    parser.add_argument("--interval", default="1 second", help="micro-batch interval")
    parser.add_argument("--once", action="store_true", help="process what is there, then stop")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    index = index_timetable(build_timetable(spark.read.parquet(args.hours)))
    records = read_event_stream(spark, args.source, fmt=args.fmt)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    query = start_visit_status_stream(
        records, index, args.target, args.checkpoint,
        audit_target=args.audit, target_format=args.fmt, trigger=trigger, query_name=None,
    )
    query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    """Run a job, ``publish``, ``merge`` or ``serve``; returns the exit status."""
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["serve"]:
        return serve(argv[1:])
    if argv[:1] == ["publish"]:
        return publish(argv[1:])
    if argv[:1] == ["merge"]:
        return merge(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m turnstile", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"give a job ({', '.join(sorted(JOBS))}) and a folder")
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
