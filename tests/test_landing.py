"""Landing folders: whole-file reads, line splitting, blank lines and trimming."""

from __future__ import annotations

import pytest

from turnstile.operators import reports
from turnstile.sources.landing import (
    file_lines,
    kept_lines,
    load_lines,
    read_landing_files,
    read_event_lines,
    read_landing_lines,
)


@pytest.fixture
def landing(tmp_path):
    # Landing files made up for the tests, with odd line ends, padding and
    # blank lines on purpose.
    kiosk = tmp_path / "landing" / "kiosk" / "2026-06-01"
    partner = tmp_path / "landing" / "partner" / "2026-06-01"
    kiosk.mkdir(parents=True)
    partner.mkdir(parents=True)
    (kiosk / "crlf.csv").write_bytes("\ufeffOpera,12:00,OK\r\n\t Beffroi,13:30,NOK \r\n\r\n".encode())
    (kiosk / "cr.csv").write_bytes("Opera,12:00,OK\r\u2003\rOpera,12:00,OK".encode())
    (partner / "lf.csv").write_bytes("location,time,status\n\u00a0\n \n\u3000\nOpera;12:00\n\n\n".encode())
    (partner / "empty.csv").write_bytes(b"")
    return tmp_path


def by_file(rows, key):
    return {r["path"].rsplit("/", 1)[-1]: r[key] for r in rows}


def test_lines_keep_file_and_number(spark, landing):
    lines = file_lines(read_landing_files(spark, str(landing))).collect()
    got = {}
    for r in lines:
        got.setdefault(r["path"].rsplit("/", 1)[-1], []).append((r["line_no"], r["line"]))
    assert sorted(got["crlf.csv"]) == [(1, "Opera,12:00,OK"), (2, "\t Beffroi,13:30,NOK "), (3, "")]
    assert sorted(got["cr.csv"]) == [(1, "Opera,12:00,OK"), (2, "\u2003"), (3, "Opera,12:00,OK")]
    assert sorted(got["lf.csv"]) == [
        (1, "location,time,status"), (2, "\u00a0"), (3, " "), (4, "\u3000"), (5, "Opera;12:00"), (6, ""), (7, ""),
    ]
    assert "empty.csv" not in got


def test_kept_lines_are_trimmed_and_blank_lines_dropped(spark, landing):
    kept = sorted(r["value"] for r in kept_lines(file_lines(read_landing_files(spark, str(landing)))).collect())
    assert kept == sorted(
        ["Opera,12:00,OK", "Beffroi,13:30,NOK", "Opera,12:00,OK", "Opera,12:00,OK",
         "location,time,status", "\u00a0", "Opera;12:00"]
    )
    keys = {r["key"] for r in load_lines(read_landing_files(spark, str(landing))).collect()}
    assert keys == {None}


def test_line_counts(spark, landing):
    rows = reports.file_line_counts(read_landing_files(spark, str(landing))).collect()
    assert by_file(rows, "lines") == {"crlf.csv": 3, "cr.csv": 3, "lf.csv": 7}
    assert by_file(rows, "blank_lines") == {"crlf.csv": 1, "cr.csv": 1, "lf.csv": 4}
    assert by_file(rows, "kept_lines") == {"crlf.csv": 2, "cr.csv": 2, "lf.csv": 3}


def test_empty_content_has_no_lines(spark):
    files = spark.createDataFrame([("a.csv", ""), ("b.csv", "\n")], "path string, content string")
    rows = reports.file_line_counts(files).collect()
    assert by_file(rows, "lines") == {"a.csv": 0, "b.csv": 1}
    assert by_file(rows, "blank_lines") == {"a.csv": 0, "b.csv": 1}


def test_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        read_landing_files(spark, str(tmp_path / "missing")).collect()


def test_split_reader_keeps_the_same_lines(spark, landing):
    whole = sorted(r["value"] for r in load_lines(read_landing_files(spark, str(landing))).collect())
    split = sorted(r["value"] for r in load_lines(read_landing_lines(spark, str(landing))).collect())
    assert split == whole


def test_read_event_lines(spark, landing):
    rows = read_event_lines(spark, str(landing / "landing" / "kiosk")).collect()
    assert sorted(r["value"] for r in rows) == ["Beffroi,13:30,NOK", "Opera,12:00,OK", "Opera,12:00,OK", "Opera,12:00,OK"]
    assert {r["key"] for r in rows} == {None}
    with pytest.raises(Exception):
        read_event_lines(spark, str(landing / "missing")).collect()
