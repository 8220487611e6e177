"""Curve building, numbering and splitting on small hand-made events."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spreadcast.operators import curves as C
from spreadcast.operators.numbering import number_by_second

SCHEMA = "cascade_id long, event_id long, user_id long, ts timestamp, seconds long, fetched_at timestamp"
BASE = 1709251200
BIG = 1876000000000000000


def events(spark, rows):
    full = [(c, e, 1, dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None), s,
             dt.datetime(2024, 3, 31)) for c, e, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_cutoff_hit_gives_one_boundary_row(spark):
    ev = events(spark, [(1, BIG + i, BASE + 20 * i) for i in range(6)])
    split = {r.elapsed: r.split for r in C.split_assignment(ev).collect()}
    assert split == {0: "train", 20: "train", 40: "train", 60: "train", 80: "boundary", 100: "test"}
    counts = C.split_counts(ev).collect()[0]
    assert (counts.n_train, counts.n_boundary, counts.n_test) == (4, 1, 1)


def test_ties_are_numbered_by_id(spark):
    ev = events(spark, [(1, BIG + 3, BASE), (1, BIG + 1, BASE), (1, BIG + 2, BASE), (1, BIG + 9, BASE - 5)])
    got = {r.event_id: r.cum_count for r in C.build_curves(ev).collect()}
    assert got == {BIG + 9: 0.0, BIG + 1: 1.0, BIG + 2: 2.0, BIG + 3: 3.0}
    ranks = {r.event_id: (r.second_rank, r.second_size) for r in C.same_second_ranks(ev).collect()}
    assert ranks[BIG + 1] == (1, 3) and ranks[BIG + 3] == (3, 3) and ranks[BIG + 9] == (1, 1)


def test_single_event_cascade_is_all_boundary(spark):
    ev = events(spark, [(1, BIG, BASE), (2, BIG + 1, BASE), (2, BIG + 2, BASE + 10)])
    split = {r.event_id: r.split for r in C.split_assignment(ev).collect()}
    assert split[BIG] == "boundary" and split[BIG + 1] == "train" and split[BIG + 2] == "test"
    cut = {r.cascade_id: r.cutoff for r in C.split_cutoffs(ev).collect()}
    assert cut[1] == float(BASE) and cut[2] == BASE + 8.0


def test_latest_reshares_count_first_then_keep_newest(spark):
    ev = events(spark, [(1, BIG + i, BASE + i) for i in range(150)] + [(2, BIG + 500 + i, BASE + i) for i in range(40)])
    rows = C.latest_reshares(ev).collect()
    one = sorted(r.n for r in rows if r.cascade_id == 1)
    two = sorted(r.n for r in rows if r.cascade_id == 2)
    assert one == list(range(51, 151)) and two == list(range(1, 41))


def test_adjacent_large_ids_and_times_after_2038_stay_exact(spark):
    ev = events(spark, [(BIG, BIG + 1, 2147483648), (BIG, BIG + 2, 2147483648), (BIG, BIG + 3, 2147483650)])
    rows = sorted(C.build_curves(ev).collect(), key=lambda r: r.event_id)
    assert [r.event_id for r in rows] == [BIG + 1, BIG + 2, BIG + 3]
    assert [r.seconds for r in rows] == [2147483648, 2147483648, 2147483650]
    assert [r.cum_count for r in rows] == [0.0, 1.0, 2.0]


def test_hot_cascade_numbering_equals_a_plain_window(spark):
    rnd = random.Random(7)
    rows = [(1, BIG + i, BASE + int(rnd.expovariate(1 / 600))) for i in range(6000)]
    rows += [(c, BIG + 10000 + c * 100 + i, BASE + rnd.randrange(0, 90000)) for c in range(2, 40) for i in range(20)]
    ev = events(spark, rows).repartition(7)
    ours = {r.event_id: r.n for r in number_by_second(ev, "cascade_id", "seconds", ["event_id"]).collect()}
    plain = ev.withColumn("n", F.row_number().over(Window.partitionBy("cascade_id").orderBy("seconds", "event_id")))
    assert ours == {r.event_id: r.n for r in plain.collect()}


def test_shifting_a_cascade_in_time_keeps_its_curve(spark):
    rows = [(1, BIG + i, BASE + i * i) for i in range(30)]
    shifted = [(c, e, s + 86400 * 3 + 17) for c, e, s in rows]
    a = sorted((r.event_id, r.elapsed, r.cum_count) for r in C.build_curves(events(spark, rows)).collect())
    b = sorted((r.event_id, r.elapsed, r.cum_count) for r in C.build_curves(events(spark, shifted)).collect())
    assert a == b


def test_train_boundary_and_test_partition_the_rows(spark):
    rnd = random.Random(3)
    rows = [(c, BIG + c * 1000 + i, BASE + rnd.randrange(0, 5000)) for c in range(1, 20) for i in range(rnd.randrange(1, 60))]
    ev = events(spark, rows)
    lab = C.split_assignment(ev).collect()
    assert len(lab) == len(rows) and {r.split for r in lab} <= {"train", "boundary", "test"}
    counts = {r.cascade_id: r for r in C.split_counts(ev).collect()}
    for c, r in counts.items():
        assert r.n_train + r.n_boundary + r.n_test == sum(1 for x in rows if x[0] == c)
    by = {}
    for r in C.build_curves(ev).collect():
        by.setdefault(r.cascade_id, []).append(r.cum_count)
    assert all(sorted(v) == [float(i) for i in range(len(v))] for v in by.values())


def test_split_fractions_are_exact_or_refused(spark):
    from fractions import Fraction

    ev = events(spark, [(1, BIG, BASE), (1, BIG + 1, BASE + 1), (1, BIG + 2, BASE + 3_000_001)])
    found = {f: [r.split for r in C.split_assignment(ev, f).orderBy("elapsed").collect()]
             for f in (Fraction(1, 3_000_001), Fraction(1, 3_000_002), 0.8)}
    assert list(found.values()) == [["train", "boundary", "test"], ["train", "test", "test"], ["train", "train", "test"]]
    with pytest.raises(ValueError):
        C.split_assignment(ev, Fraction(1, 10**9 + 7))
