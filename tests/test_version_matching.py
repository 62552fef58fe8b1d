"""Hand-worked version-matching cases on a small book made up for the test."""

import datetime as dt
import shutil
import tempfile

import pytest

from ratebook import queries
from ratebook.sources.tables import SCHEMAS, table_path

D = dt.datetime(2023, 5, 31)
OPEN = dt.datetime(9999, 12, 31)
EFF = dt.date(2023, 1, 1)
EXP = dt.date(2024, 1, 1)


def policy(key, beg, end, und="Active", eff=EFF, exp=EXP, number=None, state="MD"):
    return {
        "pol_sql_key": key, "data_source_cc": "GW", "hist_beg_eff_ts": beg, "hist_end_eff_ts": end,
        "policy_number": number or ("101" + key[3:10]), "risk_state": state, "und_code5": und,
        "policy_eff_date": eff, "policy_exp_date": exp,
    }


def vehicle(key, unit, beg, end):
    return {"pol_sql_key": key, "data_source_cc": "GW", "hist_beg_eff_ts": beg, "hist_end_eff_ts": end, "unit": unit}


def write(spark, folder, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(table_path(folder, name))


@pytest.fixture(scope="module")
def book(spark):
    folder = tempfile.mkdtemp(prefix="ratebook-versions-")
    mid = dt.datetime(2023, 5, 31, 9, 0)
    policies = [
        # Two versions meeting at midnight on the date: a vehicle open from D meets the later.
        policy("10110000010101", dt.datetime(2023, 1, 1), D),
        policy("10110000010101", D, OPEN),
        # Versions meeting at 09:00 on the date.
        policy("10110000020101", dt.datetime(2023, 1, 1), mid),
        policy("10110000020101", mid, OPEN),
        # Term starting on the date is in force; term expiring on it is not.
        policy("10110000030101", dt.datetime(2023, 1, 1), OPEN, eff=D.date(), exp=dt.date(2024, 5, 31)),
        policy("10110000040101", dt.datetime(2022, 5, 31), OPEN, eff=dt.date(2022, 5, 31), exp=D.date()),
        # NULL status fails the cancellation rule.
        policy("10110000050101", dt.datetime(2023, 1, 1), OPEN, und=None),
        # Test policy (characters 4-7 of the number are 9999).
        policy("10199990010101", dt.datetime(2023, 1, 1), OPEN, number="1019999001"),
        # An open vehicle meets the newest policy version, cancelled after the date.
        policy("10110000060101", dt.datetime(2023, 1, 1), dt.datetime(2023, 7, 1)),
        policy("10110000060101", dt.datetime(2023, 7, 1), OPEN, und="Cancelled  "),
    ]
    vehicles = [
        vehicle("10110000010101", "1", dt.datetime(2023, 1, 1), D),
        vehicle("10110000010101", "1", D, OPEN),
        vehicle("10110000020101", "1", dt.datetime(2023, 1, 1), mid),
        vehicle("10110000020101", "1", mid, OPEN),
        vehicle("10110000030101", "1", dt.datetime(2023, 1, 1), OPEN),
        vehicle("10110000040101", "1", dt.datetime(2022, 5, 31), OPEN),
        vehicle("10110000050101", "1", dt.datetime(2023, 1, 1), OPEN),
        vehicle("10199990010101", "1", dt.datetime(2023, 1, 1), OPEN),
        vehicle("10110000060101", "2", dt.datetime(2023, 1, 1), OPEN),
    ]
    write(spark, folder, "policy_hist", policies)
    write(spark, folder, "vehicle_hist", vehicles)
    yield folder
    shutil.rmtree(folder)


def snapshot(spark, book):
    rows = queries.inforce_vehicle_versions(spark, book, states=["MD"]).collect()
    return sorted((r.pol_sql_key, r.veh_beg_ts, r.pol_beg_ts) for r in rows)


def test_versions_meeting_at_midnight_both_appear(spark, book):
    got = [r for r in snapshot(spark, book) if r[0] == "10110000010101"]
    assert got == [
        ("10110000010101", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)),
        ("10110000010101", D, D),
    ]


def test_versions_meeting_later_in_the_day_give_the_earlier(spark, book):
    got = [r for r in snapshot(spark, book) if r[0] == "10110000020101"]
    assert got == [("10110000020101", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1))]


def test_term_bounds_status_and_test_policies(spark, book):
    keys = {r[0] for r in snapshot(spark, book)}
    assert "10110000030101" in keys
    assert "10110000040101" not in keys
    assert "10110000050101" not in keys
    assert "10199990010101" not in keys


def test_open_vehicle_meets_the_later_cancelled_version(spark, book):
    keys = {r[0] for r in snapshot(spark, book)}
    assert "10110000060101" not in keys
    drops = queries.late_cancellation_drops(spark, book, states=["MD"]).collect()
    assert [(r.pol_sql_key, r.unit, r.cancel_beg_ts) for r in drops] == [
        ("10110000060101", 2, dt.datetime(2023, 7, 1))
    ]
