"""Hand-worked cases of premium histories and cover spans, the new jobs, and factor attribution."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ratebook.plans import inforce, movement, situations
from ratebook.sources.tables import load_book
from tests.test_version_matching import write

OPEN = dt.datetime(9999, 12, 31)


def day(text):
    return dt.datetime.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Made up: a term that renews without a gap, is cancelled and starts again a month later."""
    folder = str(tmp_path_factory.mktemp("history"))

    def policy(key, eff, exp, beg, end=OPEN, code="Active"):
        return {"pol_sql_key": key, "policy_number": key[:10], "data_source_cc": "GW", "und_code5": code, "policy_eff_date": day(eff).date(), "policy_exp_date": day(exp).date(), "hist_beg_eff_ts": day(beg), "hist_end_eff_ts": end}

    first, second, third = "10100000010101", "10100000010201", "10100000010301"
    write(spark, folder, "policy_hist", [
        policy(first, "2022-01-01", "2022-07-01", "2022-01-01"), policy(first, "2022-01-01", "2022-07-01", "2022-01-01"),
        policy(second, "2022-07-01", "2023-01-01", "2022-07-01", day("2022-09-10")),
        policy(second, "2022-07-01", "2023-01-01", "2022-09-10", code="Cancelled  "),
        policy(third, "2022-10-01", "2023-04-01", "2022-10-01"),
    ])

    def cover(code, premium, beg, end=OPEN, unit="1"):
        return {"pol_sql_key": second, "unit": unit, "coverage_cd": code, "data_source_cc": "GW", "cov_premium_amt": premium and Decimal(premium), "hist_beg_eff_ts": day(beg), "hist_end_eff_ts": end}

    write(spark, folder, "coverage_hist", [
        cover("BI", "100.00", "2022-07-01", day("2022-08-01")), cover("BI", "120.00", "2022-08-01", None),
        cover("BI", "110.00", "2022-07-20"),  # overlaps both, and is the greatest for a while
        cover("PD", "50.00", "2022-07-01", unit="01"), cover("PD", "50.00", "2022-07-01"), cover("CMP", None, "2022-07-05"),
    ])
    write(spark, folder, "policy_jobs", [
        {"job_nbr": n, "policy_number": "1010000001 ", "tran_proc_ts": day("2022-08-01")} for n in (9, 7)
    ])
    return load_book(spark, folder)


def test_spans_join_renewals_and_end_at_a_cancellation(history):
    assert rows(movement.continuous_tenure(history)) == [
        ("1010000001", dt.date(2022, 1, 1), dt.date(2022, 9, 10), 2),
        ("1010000001", dt.date(2022, 10, 1), dt.date(2023, 4, 1), 1),
    ]


def test_premium_changes_follow_each_other(history):
    got = [(at, int(a), int(b), job) for _, at, a, b, job in rows(movement.premium_transactions(history))]
    assert got == [
        (day("2022-07-01"), 0, 150, None),
        (day("2022-07-20"), 150, 160, None),
        (day("2022-08-01"), 160, 170, 7),
        (day("2022-09-10"), 170, 0, None),
    ]


def test_typed_cells_and_packed_limits_are_available(spark, sf01):
    book = load_book(spark, sf01)
    names = ["Auto Death", "Funeral", "Work Loss", "PIP", "PIP_org"]
    sit = situations.rating_situations(book, ["MN"], template=names, typed=True)
    assert {"Auto Death_num", "Funeral_num", "Work Loss_num", "Work Loss_flag"} <= set(sit.columns)
    packed = inforce.vehicle_limits(book, ["MN"]).filter("PIP_Limit like '% %'")
    assert packed.count() and sit.filter("PIP_org like '% %' and PIP not like '% %'").count() >= packed.count()
