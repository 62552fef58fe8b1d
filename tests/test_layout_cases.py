"""Hand-worked coverage and alignment cases on a small book made up for the test."""

import datetime as dt
import shutil
import tempfile
from decimal import Decimal

import pytest

from ratebook import queries
from tests.test_version_matching import OPEN, policy, vehicle, write

T0 = dt.datetime(2023, 1, 1)


def coverage(key, unit, code, limit, premium, beg=T0, end=OPEN, source="GW"):
    return {
        "pol_sql_key": key, "data_source_cc": source, "hist_beg_eff_ts": beg, "hist_end_eff_ts": end,
        "policy_number": "101" + key[3:10], "unit": unit, "coverage_cd": code, "coverage_limit": limit,
        "cov_premium_amt": None if premium is None else Decimal(premium),
    }


def driver(key, driver_id):
    return {
        "pol_sql_key": key, "data_source_cc": "GW", "hist_beg_eff_ts": T0, "hist_end_eff_ts": OPEN,
        "driver_id": driver_id, "excluded_ind": "N",
    }


@pytest.fixture(scope="module")
def book(spark):
    folder = tempfile.mkdtemp(prefix="ratebook-layout-")
    other = policy("10110000020101", T0, OPEN)
    other["data_source_cc"] = "HDB"
    policies = [
        policy("10110000010101", T0, OPEN),
        other,
        policy("10110000030101", T0, OPEN),
        policy("10110000040101", T0, OPEN),
        # The same serial and term under a second symbol.
        policy("20110000040101", T0, OPEN, number="2011000004"),
    ]
    vehicles = [
        vehicle("10110000010101", "1", T0, OPEN),
        vehicle("10110000010101", "3", T0, OPEN),
        vehicle("10110000020101", "1", T0, OPEN),
        vehicle("10110000030101", "1", T0, OPEN),
        vehicle("10110000040101", "1", T0, OPEN),
        vehicle("20110000040101", "1", T0, OPEN),
    ]
    coverages = [
        coverage("10110000010101", "1", "BI", "100/300", "9.00"),
        coverage("10110000010101", "1", "BI", "100/300", "100.00"),
        coverage("10110000010101", "1", "COL", "500", "50.00", beg=dt.datetime(2023, 1, 2)),
        coverage("10110000010101", "3", "PD", "999", "50.00"),
        coverage("10110000020101", "1", "BI", "100/300", "20.00"),
    ]
    lookup = [
        {"st_abb": "MD", "gw_cov_peril": "BI", "gw_hdb_value": "100/300", "gw_rater_value": "100/300"},
        {"st_abb": "MD", "gw_cov_peril": "COL", "gw_hdb_value": "500", "gw_rater_value": "500"},
    ]
    drivers = [driver("10110000010101", i) for i in (11, 12, 13)] + [
        driver("10110000040101", 41), driver("20110000040101", 42)
    ]
    write(spark, folder, "policy_hist", policies)
    write(spark, folder, "vehicle_hist", vehicles)
    write(spark, folder, "coverage_hist", coverages)
    write(spark, folder, "limit_conversion", lookup)
    write(spark, folder, "driver_hist", drivers)
    yield folder
    shutil.rmtree(folder)


def test_coverage_on_other_source_policy_is_in_coverages_not_vehicles(spark, book):
    cov_keys = {r.pol_sql_key for r in queries.inforce_coverages(spark, book).collect()}
    veh_keys = {r.pol_sql_key for r in queries.inforce_vehicle_versions(spark, book, states=None).collect()}
    assert "10110000020101" in cov_keys and "10110000020101" not in veh_keys


def test_unmapped_limit_keeps_its_premium(spark, book):
    rows = queries.inforce_coverages(spark, book).filter("pol_sql_key = '10110000010101' and unit = 3").collect()
    assert [(r.PD_Limit, r.PD_System_Prem) for r in rows] == [(None, Decimal("50.00"))]


def test_bounds_split_a_vehicle_and_premium_max_is_by_value(spark, book):
    rows = queries.inforce_coverages(spark, book).filter("pol_sql_key = '10110000010101' and unit = 1").collect()
    assert len(rows) == 2
    by_vehicle = queries.inforce_coverages_by_vehicle(spark, book).filter(
        "pol_sql_key = '10110000010101' and unit = 1"
    ).collect()
    assert len(by_vehicle) == 1
    assert by_vehicle[0].BI_System_Prem == Decimal("100.00") and by_vehicle[0].COL_Limit == "500"


def test_no_coverage_rows_give_an_empty_typed_frame(spark, book):
    df = queries.inforce_coverages(spark, book, states=["PA"])
    assert df.count() == 0 and df.columns[:3] == ["pol_num", "pol_symbol", "unit"]


def test_ordinal_zip_counts_and_symbols(spark, book):
    a = queries.vehicle_driver_alignment(spark, book)
    rows = sorted((r.pol_sql_key, r.ordinal, r.unit, r.driver_id, r.vehicle_count, r.driver_count) for r in a.collect())
    assert [r for r in rows if r[0] == "10110000010101"] == [
        ("10110000010101", 1, 1, 13, 2, 3),
        ("10110000010101", 2, 3, 12, 2, 3),
        ("10110000010101", 3, None, 11, 2, 3),
    ]
    assert [r for r in rows if r[0] == "10110000030101"] == [("10110000030101", 1, 1, None, 1, 0)]
    assert [r[1] for r in rows if r[0] == "10110000040101"] == [1]
    assert [r[1] for r in rows if r[0] == "20110000040101"] == [1]
