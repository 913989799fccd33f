"""Every job over the table folders against the DuckDB SQL that states its result.

The ``odd`` folder holds nulls, repeated rows and repeated keys. Its input
topic has records with null values, so every strict job must stop there, and
its SQL must fail too.
"""

from __future__ import annotations

import pytest

from duckdb_check import assert_same_rows, data_folder, duckdb_rows
from turnstile.plans import landing, messages, streams, timetable, trips, visits

JOBS = {
    "parse_visits": (visits.parse_visits, visits.PARSED_VISITS_SQL),
    "validate_visits": (visits.validate_visits, visits.VALIDATED_VISITS_SQL),
    "route_visits": (visits.route_visits, visits.ROUTED_VISITS_SQL),
    "visits_outside_hours": (visits.visits_outside_hours, visits.VISITS_OUTSIDE_HOURS_SQL),
    "audit_visits": (visits.audit_visits, visits.AUDIT_LINES_SQL),
    "encode_visits": (visits.encode_visits, visits.ENCODED_VISITS_SQL),
    "status_corrections": (visits.status_corrections, visits.STATUS_CORRECTIONS_SQL),
    "reject_rate_by_location": (visits.reject_rate_by_location, visits.REJECT_RATE_BY_LOCATION_SQL),
    "routing_counts_by_hour": (visits.routing_counts_by_hour, visits.ROUTING_COUNTS_BY_HOUR_SQL),
    "reject_counts_by_device": (visits.reject_counts_by_device, visits.REJECT_COUNTS_BY_DEVICE_SQL),
    "unknown_locations": (visits.unknown_locations, visits.UNKNOWN_LOCATIONS_SQL),
    "near_miss_locations": (visits.near_miss_locations, visits.NEAR_MISS_LOCATIONS_SQL),
    "strict_lenient_disagreements": (visits.strict_lenient_disagreements, visits.STRICT_LENIENT_DISAGREEMENTS_SQL),
    "malformed_visit_records": (visits.malformed_visit_records, visits.MALFORMED_VISIT_RECORDS_SQL),
    "duplicate_visit_records": (visits.duplicate_visit_records, visits.DUPLICATE_VISIT_RECORDS_SQL),
    "validate_lines_lenient": (visits.validate_lines_lenient, visits.LENIENT_VERDICTS_SQL),
    "late_visit_records": (visits.late_visit_records, visits.LATE_VISIT_RECORDS_SQL),
    "visit_status_batch": (visits.visit_status_batch, visits.ROUTED_MESSAGES_SQL),
    "backfill_visit_window": (visits.backfill_visit_window, visits.ROUTED_MESSAGES_SQL),
    "decode_visits": (messages.decode_visits, messages.DECODED_MESSAGES_SQL),
    "audit_from_outputs": (messages.audit_from_outputs, messages.AUDIT_FROM_OUTPUTS_SQL),
    "revalidate_dead_letters": (messages.revalidate_dead_letters, messages.REEMITTED_DEAD_LETTERS_SQL),
    "output_messages_by_day": (messages.output_messages_by_day, messages.OUTPUT_MESSAGES_BY_DAY_SQL),
    "stale_accepted_messages": (messages.stale_accepted_messages, messages.STALE_ACCEPTED_MESSAGES_SQL),
    "last_seen_places": (streams.last_seen_places, streams.LAST_SEEN_PLACES_SQL),
    "trip_flows": (trips.trip_flows, trips.TRIP_FLOWS_SQL),
    "reconcile_outputs": (trips.reconcile_outputs, trips.RECONCILED_OUTPUTS_SQL),
    "visits_lost_at_midnight": (trips.visits_lost_at_midnight, trips.VISITS_LOST_AT_MIDNIGHT_SQL),
    "peak_presence_by_place": (trips.peak_presence_by_place, trips.PEAK_PRESENCE_SQL),
    "suggest_opening_hours": (trips.suggest_opening_hours, trips.SUGGESTED_HOURS_SQL),
    "deduplicated_visit_stream": (streams.deduplicated_visit_stream, streams.DEDUPLICATED_VISITS_SQL),
    "device_stays_stream": (streams.device_stays_stream, streams.DEVICE_STAYS_SQL),
    "write_routed": (messages.write_routed_messages, messages.WRITTEN_MESSAGES_SQL),
    "load_visit_files": (landing.load_visit_files, landing.LOADED_LINES_SQL),
    "file_line_counts": (landing.file_line_counts, landing.FILE_LINE_COUNTS_SQL),
    "malformed_file_lines": (landing.malformed_file_lines, landing.MALFORMED_FILE_LINES_SQL),
    "partner_files_lenient": (landing.partner_files_lenient, landing.PARTNER_LINES_LENIENT_SQL),
    "startup_load_and_validate": (landing.startup_load_and_validate, landing.KIOSK_MESSAGES_SQL),
    "build_timetable": (timetable.build_timetable, timetable.TIMETABLE_RANGES_SQL),
    "timetable_anomalies": (timetable.timetable_anomalies, timetable.TIMETABLE_ANOMALIES_SQL),
    "visit_status_stream": (streams.visit_status_stream, streams.STREAMED_MESSAGES_SQL),
    "read_visit_stream": (streams.read_visit_stream, streams.CAPTURED_VISIT_EVENTS_SQL),
    "decode_dead_letter_stream": (streams.decode_dead_letter_stream, streams.DECODED_DEAD_LETTERS_SQL),
    "lenient_import_stream": (streams.lenient_import_stream, streams.LENIENT_IMPORTS_SQL),
}

# Jobs that read the input topic strictly and so stop on its malformed records.
STRICT_JOBS = {
    "parse_visits", "validate_visits", "route_visits", "visits_outside_hours", "audit_visits",
    "encode_visits", "status_corrections", "reject_rate_by_location", "routing_counts_by_hour",
    "reject_counts_by_device", "unknown_locations", "near_miss_locations",
    "strict_lenient_disagreements", "visit_status_batch", "visit_status_stream", "backfill_visit_window",
    "visits_lost_at_midnight", "suggest_opening_hours", "deduplicated_visit_stream",
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql(spark, name):
    job, sql = JOBS[name]
    folder = data_folder("sf0.001")
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_odd_tables(spark, name):
    job, sql = JOBS[name]
    folder = data_folder("odd")
    if name in STRICT_JOBS:
        with pytest.raises(Exception):
            duckdb_rows(folder, sql)
        with pytest.raises(Exception):
            job(spark, folder).collect()
    else:
        assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


def test_backfill_with_an_explicit_window(spark):
    from turnstile.plans.inputs import STRICT_VISITS_SQL, json_message_sql

    folder = data_folder("sf0.01")
    start, end = "2026-06-10 06:00:00", "2026-06-12 18:30:00"
    sql = f"""WITH {STRICT_VISITS_SQL}
    SELECT out_topic, key, {json_message_sql('location', 'time', 'status')}
    FROM routed_visits
    WHERE timestamp >= TIMESTAMP '{start}' AND timestamp < TIMESTAMP '{end}'"""
    got = visits.backfill_visit_window(spark, folder, start, end).collect()
    assert got
    assert_same_rows(got, duckdb_rows(folder, sql))
