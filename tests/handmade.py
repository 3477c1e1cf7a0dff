"""A ten-row library whose results are checked by hand, built as a DataFrame."""

from __future__ import annotations

import csv
import datetime as dt
import io

from tracklab.schemas import TRACKS

# Made-up entries: two lists, a track added four times with a popularity
# change, a renamed remaster sharing an ISRC, an hour-long track, a track
# without artist, album or date, and one with the unknown year 0000.
HAND_TABLE = """id,name,artist,artist_id,album,album_id,release_date,duration_ms,popularity,explicit,isrc,added_at,playlist_source
t1,Alpha,Ann,a1,One,b1,1985-06-01,180000,50,false,X1,2020-01-05T10:00:00,playlist_1
t1,Alpha,Ann,a1,One,b1,1985-06-01,180000,50,false,X1,2020-01-06T10:00:00,playlist_1
t1,Alpha,Ann,a1,One,b1,1985-06-01,180000,50,false,X1,2020-02-01T10:00:00,playlist_1
t1,Alpha,Ann,a1,One,b1,1985-06-01,180000,52,false,X1,2021-03-01T10:00:00,playlist_2
t2,Beta,Ann,a1,One,b1,1985-06-01,240000,70,true,X2,2020-01-07T10:00:00,playlist_1
t3,Alpha - Remastered,Ann,a1,Best,b2,2011,181000,30,false,X1,2021-03-02T10:00:00,playlist_2
t4,Gamma,Bo,a2,Two,b3,1999-12,3725000,,false,,2021-03-03T10:00:00,playlist_2
t4,Gamma,Bo,a2,Two,b3,1999-12,3725000,,false,,2021-03-04T10:00:00,playlist_2
t5,Delta,,,,,,0,0,false,,,playlist_1
t6,Alpha,,,Three,b4,0000,600000,100,true,X3,2021-04-01T10:00:00,playlist_2
"""

FETCHED = dt.datetime(2021, 5, 1, 12, 0, 0)


def _value(field, text):
    if text == "":
        return None
    t = field.dataType.simpleString()
    if t == "int":
        return int(text)
    if t == "boolean":
        return text == "true"
    if t == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    return text


def hand_rows():
    rows = []
    for rec in csv.DictReader(io.StringIO(HAND_TABLE)):
        rows.append(tuple(FETCHED if f.name == "fetched_at" else _value(f, rec[f.name]) for f in TRACKS.fields))
    return rows


def hand_entries(spark):
    return spark.createDataFrame(hand_rows(), TRACKS)
