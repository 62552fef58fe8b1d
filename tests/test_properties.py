"""Laws the queries must keep, checked on the regular tables."""

import contextlib
import io
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ratebook import queries
from ratebook.plans import situations
from ratebook.sources.tables import load_book


def test_alignment_rows_per_key_is_max_of_counts(spark, sf01):
    a = queries.vehicle_driver_alignment(spark, sf01)
    per_key = a.groupBy("pol_sql_key").agg(
        F.count(F.lit(1)).alias("n"), F.max("vehicle_count").alias("v"), F.max("driver_count").alias("d"),
        F.min("ordinal").alias("lo"), F.max("ordinal").alias("hi"),
    )
    bad = per_key.filter((F.col("n") != F.greatest("v", "d")) | (F.col("lo") != 1) | (F.col("hi") != F.col("n")))
    assert bad.count() == 0
    assert a.filter((F.col("driver_count") == 0) & F.col("driver_id").isNotNull()).count() == 0


def test_situations_has_one_row_per_slot(spark, sf01):
    sit = queries.rating_situations(spark, sf01)
    slots = queries.vehicle_driver_alignment(spark, sf01)
    assert sit.count() == slots.count()
    assert sit.select("POL_NUM", "Ordinal").distinct().count() <= sit.count()
    assert sit.filter(F.col("Vehicle Count") < F.col("Ordinal")).filter(F.col("Vehicle #").isNotNull()).count() == 0


def test_many_states_equal_single_states(spark, sf01):
    whole = queries.inforce_vehicle_versions(spark, sf01, states=["MD", "PA", "NJ"])
    parts = [queries.inforce_vehicle_versions(spark, sf01, states=[s]) for s in ("MD", "PA", "NJ")]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert whole.exceptAll(union).count() == 0 and union.exceptAll(whole).count() == 0


PLAN_QUERIES = [
    "inforce_vehicle_versions", "inforce_coverages", "vehicle_driver_alignment", "rating_situations",
    "premium_table", "history_interval_anomalies",
    "inforce_monthly_snapshots", "late_cancellation_drops", "stored_vs_counted", "limit_mix_by_state",
]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_have_no_python_udf_or_cartesian_join(spark, sf01, name):
    df = getattr(queries, name)(spark, sf01)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_situations_one_row_per_slot_on_odd_rows(spark, odd):
    sit = queries.rating_situations(spark, odd)
    slots = queries.vehicle_driver_alignment(spark, odd)
    assert sit.count() == slots.count()


def test_monthly_snapshots_equal_month_by_month(spark, sf01):
    monthly = queries.inforce_monthly_snapshots(spark, sf01, "2023-03", "2023-06")
    parts = []
    for d in ("2023-03-31", "2023-04-30", "2023-05-31", "2023-06-30"):
        v = queries.inforce_vehicle_versions(spark, sf01, states=None, eval_date=d)
        parts.append(
            v.groupBy("risk_state").agg(
                F.count_distinct("pol_sql_key", "unit").alias("vehicles"),
                F.count_distinct("pol_sql_key").alias("policies"),
            ).select(F.lit(d).cast("date").alias("eval_date"), "risk_state", "vehicles", "policies")
        )
    expected = parts[0]
    for p in parts[1:]:
        expected = expected.unionByName(p)
    assert monthly.exceptAll(expected).count() == 0 and expected.exceptAll(monthly).count() == 0


def test_state_coverage_totals_add_up_to_state_totals(spark, sf01):
    by_cov = queries.rate_change_by_state_coverage(spark, sf01).groupBy("st_abb").agg(
        F.sum("current_total").alias("c"), F.sum("proposed_total").alias("p")
    )
    check = queries.rate_change_check(spark, sf01).select("st_abb", "current_total", "proposed_total")
    joined = check.join(by_cov, "st_abb", "full")
    assert joined.filter((F.col("c") != F.col("current_total")) | (F.col("p") != F.col("proposed_total"))).count() == 0
    assert joined.filter(F.col("c").isNull() | F.col("current_total").isNull()).count() == 0


def test_template_may_name_any_extract_field(spark, sf001):
    names = ["POLICY_NUMBER", "Insurance_Score", "Annual Mileage", "Number of Late Payments", "LICENSED_EXPER", "no such"]
    book = load_book(spark, sf001)
    sit = situations.rating_situations(book, template=names, typed=True)
    assert sit.columns == [*names, "Annual Mileage_num"]
    filled = sit.agg(*[F.count(F.nullif(F.col(f"`{n}`").cast("string"), F.lit(""))).alias(n) for n in names]).first()
    assert all(filled[n] > 0 for n in names[:-1]) and filled["no such"] == 0
    scores = situations.inforce_vehicles(book).agg(F.sum("insurance_score")).first()[0]
    assert sit.agg(F.sum("Insurance_Score")).first()[0] == scores
