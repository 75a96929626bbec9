"""Nine hand-made posts that pin the NULL, tie and grain rules of the daily reports.

The rows are made up for the test. They go through the CSV parser, so the
quoted newline, doubled quotes and empty fields are exercised too.
"""

import datetime as dt

import pytest

from starling.operators import  replies

EDGE_CSV = (
    "status_id,user_id,created_at,screen_name,text,source,reply_to_status_id,reply_to_user_id,is_quote\n"
    '101,1,2020-03-29T08:00:00Z,zed,"#a, ""quoted""\n#b #a",web,,,FALSE\n'
    "102,1,2020-03-29T09:00:00Z,amy,no tags,phone,101,1,TRUE\n"
    "103,1,2020-03-29T10:00:00Z,amy,#España #COVID-19,web,NA,NA,TRUE\n"
    "104,2,2020-03-29T08:30:00Z,bob,#c,web,101,1,TRUE\n"
    "105,2,2020-03-29T08:30:00Z,rob,,web,101,99,TRUE\n"
    "106,2,2020-03-30T00:00:05Z,bob,#d,web,101,1,FALSE\n"
    "107,3,2020-03-29T07:59:00Z,cat,x/#frag,web,102,1,TRUE\n"
    "108,3,2020-03-29T11:00:00Z,,#e,,101,1,true\n"
    "109,3,2020-03-29T12:00:00Z,dog,#e,web,999,7,TRUE\n"
)


def _by_user(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.user_id, []).append(r)
    return out


def test_delay_ignores_session_time_zone(spark):
    # Made-up posts a day apart, across a daylight-saving change in New York.
    cols = "status_id string, user_id string, created_at string, reply_to_status_id string, reply_to_user_id string, is_quote string, export_file string"
    rows = [
        ("1", "a", "2022-11-05T12:00:00Z", None, None, "FALSE", "exports/2022-11-05 x.CSV"),
        ("2", "b", "2022-11-06T12:00:00Z", "1", "a", "TRUE", "exports/2022-11-06 x.CSV"),
    ]
    posts = spark.createDataFrame(rows, cols)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = replies.quote_reply_latency(posts).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.reply_delay.total_seconds() for r in got] == [86400.0]
