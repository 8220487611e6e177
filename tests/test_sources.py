"""Readers and writers: literal points, LIBSVM round trip, JSON archives, 64-bit ids."""

import json

from pyspark.sql import functions as F

from spreadcast.functions.records import capture_record
from spreadcast.sources.libsvm import read_libsvm, write_libsvm
from spreadcast.sources.points import points_from_rows
from spreadcast.sources.tables import read_statuses_json


def test_points_from_rows_keep_declared_types(spark):
    df = points_from_rows(spark, [(0.0, None, None, 1709251200), {"retweet": 1.0, "date": 2147483648}])
    assert df.schema.simpleString() == "struct<retweet:double,like:int,comments:int,date:bigint>"
    assert [r.date for r in df.collect()] == [1709251200, 2147483648]


def test_libsvm_round_trip_keeps_zeros(spark, tmp_path):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (3.0, 120.0, 14400.0), (5.0, 2591999.0, 2591999.0 ** 2)],
                               "y double, a double, b double")
    path = str(tmp_path / "points")
    write_libsvm(df, "y", ["a", "b"], path)
    back = sorted((r.label, tuple(r.features)) for r in read_libsvm(spark, path, 2).collect())
    assert back == sorted((r.y, (r.a, r.b)) for r in df.collect())


def test_status_archive_json_keeps_large_ids_and_missing_fields(spark, tmp_path):
    # Search responses made up for the test: a reshare, an error record, a withheld status.
    lines = [
        {"id": 1742000000000000001, "created_at": "Tue Jan 02 03:04:05 +0000 2024", "text": "RT bridge reopens",
         "parent_id": 1742000000000000000},
        {"message": "too many requests", "code": 88},
        {"id": 1742000000000000002, "created_at": "Tue Jan 02 03:04:06 +0000 2024"},
    ]
    (tmp_path / "page.json").write_text("\n".join(json.dumps(x) for x in lines) + "\n")
    rows = read_statuses_json(spark, str(tmp_path)).collect()
    assert [r.id for r in rows] == [1742000000000000001, None, 1742000000000000002]
    assert rows[1].code == 88 and rows[0].search_metadata is None


def test_capture_record_is_valid_json_with_exact_id(spark):
    df = spark.createDataFrame([(1704164645, 1742000000000000001), (1704164646, 1742000000000000002)],
                               "seconds long, id long")
    recs = [r[0] for r in df.select(capture_record(F.col("seconds"), F.col("id"))).collect()]
    assert recs[0] == '{"date":"2024-01-02 03:04:05","seconds":1704164645,"id":1742000000000000001}'
    assert [json.loads(x)["id"] for x in recs] == [1742000000000000001, 1742000000000000002]


def test_text_logs_read_back_as_numbered_lines(spark, tmp_path):
    from spreadcast.operators.capture import capture_records
    from spreadcast.sources.text_lines import read_capture_logs, read_date_series

    # Capture lines made up for the test, in the collectors' format: CR LF and a
    # leading space, a final line of one space, and one line cut short.
    log = ('{"date" : 2024-01-02 03:04:05, "seconds" : 1704164645, "id": 1742000000000000001 }\r\n'
           ' {"date" : 2024-01-02 03:04:06, "seconds" : 1704164646, "id": 1742000000000000002 , count 3 }\r\n'
           ' {"date" : 2024-01-02 03:0\r\n'
           ' ')
    (tmp_path / "poll-7-1.log").write_text(log)
    lines = read_capture_logs(spark, str(tmp_path / "poll-7-1.log")).collect()
    assert [(r.log_file, r.line_no) for r in lines] == [("poll-7-1.log", i) for i in range(1, 5)]
    recs = capture_records(read_capture_logs(spark, str(tmp_path / "poll-7-1.log"))).collect()
    assert [(r.line_no, r.id, r["count"]) for r in recs] == [(1, 1742000000000000001, None), (2, 1742000000000000002, 3)]
    (tmp_path / "series-1.txt").write_text("Sun Dec 29 18:36:19 +0000 2019\nSun Dec 29 18:36:18 +0000 2019\n")
    series = read_date_series(spark, str(tmp_path / "series-1.txt")).collect()
    assert [(r.series_file, r.line_no, r.created_at) for r in series] == [
        ("series-1.txt", 1, "Sun Dec 29 18:36:19 +0000 2019"), ("series-1.txt", 2, "Sun Dec 29 18:36:18 +0000 2019")]


def test_day_numbers_match_the_plotted_values(spark, tmp_path):
    from spreadcast.operators.capture import date_series_points
    from spreadcast.sources.text_lines import read_date_series

    (tmp_path / "series-1.txt").write_text("Sun Dec 29 18:36:19 +0000 2019\nSun Dec 29 18:36:18 +0000 2019\n")
    pts = sorted(date_series_points(read_date_series(spark, str(tmp_path))).collect(), key=lambda r: r.n)
    assert abs(pts[0].day_number - 737422.7752083334) < 1e-9 and abs(pts[1].day_number - 737422.7752199074) < 1e-9
    assert [p.line_no for p in pts] == [2, 1]


def test_broken_archive_lines_are_kept_apart(spark, tmp_path):
    from spreadcast.plans.status_jobs import archived_events

    # Made-up responses: a reshare fetched twice, whose first copy was cut off by a crash.
    status = {"id": 1876000000000000010, "created_at": "Fri Mar 01 12:00:00 +0000 2024", "text": 'RT "a"\n\u2028b',
              "parent_id": 1876000000000000001, "user_id": 7}
    first = json.dumps({**status, "fetched_at": "2024-03-01 12:01:00.000001"})
    second = json.dumps({**status, "fetched_at": "2024-03-01 12:05:00.123456"})
    error = json.dumps({"message": "Over capacity", "code": 130, "fetched_at": "2024-03-01 12:06:00"})
    (tmp_path / "responses.json").write_text("\n".join([first[:-9], second, error]))
    rows = archived_events(spark, str(tmp_path)).withColumn("micros", F.unix_micros("fetched_at")).collect()
    assert [(r.event_id, r.cascade_id, r.micros % 1_000_000) for r in rows] == [(status["id"], status["parent_id"], 123456)]
