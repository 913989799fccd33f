"""Small inputs of the visit validator, built by the tests.

``SAMPLE_HOURS`` is a timetable of nine places and ``SAMPLE_EVENTS`` 25
events against it; the expected verdicts follow from the validation rules.
"""

from __future__ import annotations

from turnstile.operators.timetable import build_timetable, index_timetable

# Opening hours of nine places: location, opens, closes.
SAMPLE_HOURS = [
    ("Gare Lille Flandres", "04:35", "00:15"),
    ("St Maurice church", "11:00", "18:00"),
    ("Restaurant Les Moules", "12:00", "15:00"),
    ("Restaurant Les Moules", "19:00", "22:00"),
    ("Place Charles de Gaulle", "00:00", "23:59"),
    ("Vieille Bourse", "13:00", "19:00"),
    ("Opera", "01:30", "18:00"),
    ("Beffroi", "10:00", "13:00"),
    ("Beffroi", "14:00", "17:30"),
    ("Place Louise de Bettignies", "00:00", "23:59"),
    ("Cathedral Notre Dame de la Treille", "10:30", "18:15"),
]

# The published sample events (the misspelt "Gaules" is part of the sample)
# with the verdict the rules give each.
SAMPLE_EVENTS = [
    ("Place Louise de Bettignies,22:07,OK", "OK"),
    ("Place Louise de Bettignies,06:07,NOK", "OK"),
    ("Gare Lille Flandres,02:55,NOK", "NOK"),
    ("Gare Lille Flandres,02:58,NOK", "NOK"),
    ("Vieille Bourse,08:23,NOK", "NOK"),
    ("Beffroi,13:33,NOK", "NOK"),
    ("Place Charles de Gaules,02:35,OK", "NOK"),
    ("Gare Lille Flandres,03:15,NOK", "NOK"),
    ("Place Charles de Gaules,09:22,OK", "NOK"),
    ("Opera,11:11,OK", "OK"),
    ("Place Louise de Bettignies,10:45,OK", "OK"),
    ("Gare Lille Flandres,14:10,NOK", "OK"),
    ("Vieille Bourse,19:05,OK", "NOK"),
    ("Beffroi,21:30,NOK", "NOK"),
    ("Place Charles de Gaules,07:50,OK", "NOK"),
    ("Opera,12:00,OK", "OK"),
    ("Place Louise de Bettignies,23:15,NOK", "OK"),
    ("Gare Lille Flandres,05:05,NOK", "OK"),
    ("Vieille Bourse,17:20,OK", "OK"),
    ("Beffroi,20:40,OK", "NOK"),
    ("Place Charles de Gaules,04:10,NOK", "NOK"),
    ("Opera,13:30,NOK", "OK"),
    ("Place Louise de Bettignies,15:25,OK", "OK"),
    ("Gare Lille Flandres,16:55,OK", "OK"),
    ("Vieille Bourse,18:45,NOK", "OK"),
]

# Edge cases, made up for the tests and malformed on purpose: a line, its
# strict verdict ("fails" when the strict validator stops) and its lenient
# verdict ("sentinel" for the Invalid row).
EDGE_CASES = [
    ("Opera,01:29,x", "NOK", "KO"),
    ("Opera,01:30,x", "OK", "OK"),
    ("Opera,18:00,x", "OK", "OK"),
    ("Opera,18:00:00,x", "OK", "OK"),
    ("Opera,18:00:00.000000001,x", "NOK", "KO"),
    ("Beffroi,14:00,x", "OK", "OK"),
    ("Place Charles de Gaulle,23:59:30,x", "NOK", "KO"),
    ("Gare Lille Flandres,23:59,x", "OK", "OK"),
    ("Gare Lille Flandres,00:10,x", "NOK", "KO"),
    ("opera,12:00,x", "NOK", "KO"),
    (",12:00,x", "NOK", "KO"),
    ("Opera ,12:00,x", "NOK", "OK"),
    ("Opera, 12:00,x", "fails", "OK"),
    ("Opera,12:00", "fails", "OK"),
    ("Opera,12:00,", "fails", "OK"),
    ("Opera,12:00,,x", "OK", "OK"),
    ("Opera,12:00,x,y", "OK", "OK"),
    ('"Opera",12:00,x', "NOK", "KO"),
    ("Opera,9:00,x", "fails", "sentinel"),
    ("Opera,24:00,x", "fails", "sentinel"),
    ("Nowhere,25:00,x", "fails", "sentinel"),
    ("location,time,status", "fails", "sentinel"),
    ("", "fails", "sentinel"),
    (None, "fails", "sentinel"),
]

RAW_SCHEMA = "key string, value string"


def sample_index(spark, hours=SAMPLE_HOURS):
    df = spark.createDataFrame(hours, "location string, opens string, closes string")
    return index_timetable(build_timetable(df))


def raw(spark, values, keys=None):
    keys = keys or [None] * len(values)
    return spark.createDataFrame(list(zip(keys, values)), RAW_SCHEMA)
