"""Defects in version histories, on a small vehicle history made up for the test."""

import contextlib
import datetime as dt
import io

from ratebook.plans.quality import history_interval_anomalies
from ratebook.sources.tables import SCHEMAS, load_book


def day(n):
    return dt.datetime(2023, 1, n)


def vehicle(key, unit, beg, end, **other):
    row = dict.fromkeys(SCHEMAS["vehicle_hist"].names)
    return row | {"pol_sql_key": key, "unit": unit, "hist_beg_eff_ts": beg, "hist_end_eff_ts": end} | other


def issues(spark, rows):
    history = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMAS["vehicle_hist"])
    book = load_book(spark, "unused").with_table("vehicle_hist", history)
    found = [tuple(r)[1:] for r in history_interval_anomalies(book, ["vehicle_hist"]).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_each_row_of_a_history_is_read_and_dealt_once(spark, sf001):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        history_interval_anomalies(load_book(spark, sf001), ["vehicle_hist"]).explain()
    plan = plan.getvalue()
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning(pol_sql_key") == plan.count("Exchange ") == 1


def test_copies_and_overlaps_of_repeated_versions(spark):
    rows = [
        vehicle("1", "1", day(1), day(5), zone="7"), vehicle("1", "1", day(1), day(5), zone="7"),
        vehicle("1", "1", day(5), day(9)),
        # Rows that differ only in which column holds the value are no copies.
        vehicle("2", "1", day(1), day(5), zone="7"), vehicle("2", "1", day(1), day(5), symbol="7"),
        # A version inside another, one in two rows that are no copies.
        vehicle("3", "1", day(1), day(9)), vehicle("3", "1", day(2), day(3)), vehicle("3", "1", day(2), day(3), zone="7"),
        vehicle("3", "2", day(2), day(3)),
    ]
    assert issues(spark, rows) == {
        ("1", "1", day(1), day(5), "repeated"),
        ("3", "1", day(1), day(9), "overlap"), ("3", "1", day(2), day(3), "overlap"),
    }
    assert issues(spark, []) == set()


def test_rows_without_a_key_or_bound_overlap_nothing(spark):
    rows = [
        vehicle("1", None, day(1), day(5)), vehicle("1", None, day(2), day(6)),
        vehicle(None, "1", day(1), day(5)), vehicle(None, "1", day(2), day(6)), vehicle(None, "1", day(2), day(6)),
        vehicle("2", "1", day(3), None), vehicle("2", "1", day(3), None), vehicle("2", "1", None, day(9)),
        vehicle("2", "1", day(4), day(5)), vehicle("2", "1", day(7), day(6)),
    ]
    assert issues(spark, rows) == {
        (None, "1", day(2), day(6), "repeated"),
        ("2", "1", day(3), None, "null_end"), ("2", "1", day(3), None, "repeated"),
        ("2", "1", day(7), day(6), "end_before_beg"),
    }
