"""In-force snapshots: which policy, vehicle, coverage and driver versions are in force on
an evaluation date, and the per-vehicle limits and premiums laid out one column per coverage.

Filters are written on bare columns so that Catalyst pushes them into the Parquet scan;
only the columns a query uses are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import DEFAULT_EVAL_DATE
from ratebook.functions import dates, keys, rules
from ratebook.functions.limits import COVERAGE_CODES, coverage_limit_key
from ratebook.operators.reshape import pivot_measures, spread
from ratebook.operators.temporal import covers, in_term, match_versions
from ratebook.sources.tables import Book

# The states the book writes, in the order of the state list.
ALL_STATES = ["MD", "PA", "NJ", "MN", "AZ", "CO", "KS", "CA", "DE", "MO", "VA"]
SOURCE_SYSTEM = "GW"

DateLike = str | dt.date


def _states(states: Sequence[str] | None) -> list[str]:
    return list(ALL_STATES) if states is None else list(states)


def not_cancelled(und_code5: str = "und_code5"):
    """Not ``Cancelled`` (trailing blanks ignored); NULL fails."""
    return rules.code(und_code5) != F.lit("Cancelled")


def rated_policies(
    policy_hist: DataFrame,
    states: Sequence[str] | None,
    eval_date: DateLike,
    *,
    source: str | None = SOURCE_SYSTEM,
    test_key: str = "policy_number",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Policy versions eligible to be matched: source, state, in term, not cancelled and
    not a test policy.  The version itself need not cover the date.

    Returns ``pol_sql_key``, ``pol_beg_ts``, ``pol_end_ts``, ``risk_state``, the term dates,
    ``policy_number`` and any extra ``columns``.
    """
    p = policy_hist
    cond = (
        p.risk_state.isin(_states(states))
        & in_term("policy_eff_date", "policy_exp_date", eval_date)
        & not_cancelled()
        & ~keys.is_test_policy(test_key)
    )
    if source is not None:
        cond = (p.data_source_cc == source) & cond
    base = ["pol_sql_key", "policy_number", "risk_state", "policy_eff_date", "policy_exp_date"]
    extra = [c for c in columns if c not in base]
    return p.filter(cond).select(
        *base,
        *extra,
        F.col("hist_beg_eff_ts").alias("pol_beg_ts"),
        F.col("hist_end_eff_ts").alias("pol_end_ts"),
    )


def inforce_policy_versions(
    book: Book, states: Sequence[str] | None = None, eval_date: DateLike = DEFAULT_EVAL_DATE
) -> DataFrame:
    """Policy versions in force on the date after the source, term, cancellation and
    test-policy rules."""
    p = rated_policies(book.policy_hist, states, eval_date, columns=["hist_beg_eff_ts", "hist_end_eff_ts"])
    p = p.filter(covers("hist_beg_eff_ts", "hist_end_eff_ts", eval_date))
    return p.select(
        "pol_sql_key",
        keys.policy_id("pol_sql_key").alias("policy_id"),
        keys.policy_symbol("policy_number").alias("policy_symbol"),
        "risk_state",
        "policy_eff_date",
        "policy_exp_date",
        "pol_beg_ts",
        "pol_end_ts",
    )


def vehicle_pairs(
    book: Book,
    states: Sequence[str] | None,
    eval_date: DateLike,
    *,
    policy_columns: Sequence[str] = (),
    vehicle_columns: Sequence[str] = (),
) -> DataFrame:
    """In-force vehicle versions paired with the policy version in effect at their end.

    Carries the policy's ``policy_columns`` and the vehicle's ``vehicle_columns`` besides
    the keys and the four bounds.
    """
    pol = rated_policies(book.policy_hist, states, eval_date, columns=policy_columns)
    v = book.vehicle_hist
    veh = v.filter(
        (v.data_source_cc == SOURCE_SYSTEM) & covers("hist_beg_eff_ts", "hist_end_eff_ts", eval_date)
    ).select(
        "pol_sql_key",
        F.col("unit").alias("unit_text"),
        *[c for c in vehicle_columns if c not in ("unit",)],
        F.col("hist_beg_eff_ts").alias("veh_beg_ts"),
        F.col("hist_end_eff_ts").alias("veh_end_ts"),
    )
    pairs = match_versions(pol, veh, "pol_sql_key", "pol_beg_ts", "pol_end_ts", "veh_end_ts")
    return pairs.withColumn("unit", keys.int_or_zero("unit_text"))


def inforce_vehicle_versions(
    book: Book, states: Sequence[str] | None = ("MD",), eval_date: DateLike = DEFAULT_EVAL_DATE
) -> DataFrame:
    """Vehicles in force on the date, each paired with the policy version it matches."""
    pairs = vehicle_pairs(book, states, eval_date)
    return pairs.select(
        "pol_sql_key",
        keys.policy_id("pol_sql_key").alias("policy_id"),
        keys.policy_symbol("policy_number").alias("policy_symbol"),
        "unit",
        "risk_state",
        "veh_beg_ts",
        "veh_end_ts",
        "pol_beg_ts",
        "pol_end_ts",
    )


def driver_pairs(
    book: Book,
    states: Sequence[str] | None,
    eval_date: DateLike,
    *,
    policy_columns: Sequence[str] = (),
    driver_columns: Sequence[str] = (),
) -> DataFrame:
    """Rated (not excluded) in-force driver versions paired with their policy version."""
    pol = rated_policies(
        book.policy_hist, states, eval_date, test_key="pol_sql_key", columns=policy_columns
    )
    d = book.driver_hist
    drv = d.filter(
        (d.data_source_cc == SOURCE_SYSTEM)
        & covers("hist_beg_eff_ts", "hist_end_eff_ts", eval_date)
        & (rules.code("excluded_ind") != F.lit("Y"))
    ).select(
        "pol_sql_key",
        "driver_id",
        *[c for c in driver_columns if c != "driver_id"],
        F.col("hist_beg_eff_ts").alias("drv_beg_ts"),
        F.col("hist_end_eff_ts").alias("drv_end_ts"),
    )
    return match_versions(pol, drv, "pol_sql_key", "pol_beg_ts", "pol_end_ts", "drv_end_ts")


def rated_driver_versions(
    book: Book, states: Sequence[str] | None = None, eval_date: DateLike = DEFAULT_EVAL_DATE
) -> DataFrame:
    """Rated drivers in force, with age and licensed years at the term's start."""
    pairs = driver_pairs(
        book, states, eval_date, driver_columns=["birth_date", "license_date", "driver_age"]
    )
    return pairs.select(
        "pol_sql_key",
        keys.policy_id("pol_sql_key").alias("policy_id"),
        "risk_state",
        "driver_id",
        "policy_eff_date",
        "drv_beg_ts",
        "drv_end_ts",
        "pol_beg_ts",
        "pol_end_ts",
        dates.half_years("birth_date", "policy_eff_date").alias("calc_age"),
        dates.half_years("license_date", "policy_eff_date").alias("years_licensed"),
        F.col("driver_age").alias("stored_age"),
    )


def inforce_coverage_versions(
    book: Book,
    states: Sequence[str] | None = None,
    eval_date: DateLike = DEFAULT_EVAL_DATE,
    *,
    with_match: bool = False,
) -> DataFrame:
    """Coverage rows in force, matched to policy versions of any source system, with their
    lookup key and the rater's limit (one row per matching lookup row, NULL when none).

    ``with_match`` adds ``limit_matched``: whether any lookup row matched the key."""
    pol = rated_policies(book.policy_hist, states, eval_date, source=None).select(
        "pol_sql_key", "risk_state", "pol_beg_ts", "pol_end_ts"
    )
    c = book.coverage_hist
    cov = c.filter(
        (c.data_source_cc == SOURCE_SYSTEM) & covers("hist_beg_eff_ts", "hist_end_eff_ts", eval_date)
    ).select(
        "pol_sql_key",
        "policy_number",
        "unit",
        "coverage_cd",
        "coverage_limit",
        "stacking_ind",
        "cov_option",
        "pip_med_option",
        "nj_ext_med_limit",
        "cov_premium_amt",
        F.col("hist_beg_eff_ts").alias("cov_beg_ts"),
        F.col("hist_end_eff_ts").alias("cov_end_ts"),
    )
    # Hashing the few, narrow policy versions spares each task a sort of its many coverage rows.
    pairs = match_versions(pol.hint("shuffle_hash"), cov, "pol_sql_key", "pol_beg_ts", "pol_end_ts", "cov_end_ts")
    keyed = pairs.withColumn(
        "limit_key",
        coverage_limit_key(
            "risk_state", "coverage_cd", "coverage_limit", "stacking_ind",
            "cov_option", "pip_med_option", "nj_ext_med_limit",
        ),
    )
    lookup = book.limit_conversion.select(
        F.col("st_abb").alias("_lk_state"),
        F.col("gw_cov_peril").alias("_lk_cov"),
        F.col("gw_hdb_value").alias("_lk_value"),
        F.col("gw_rater_value").alias("rater_limit"),
    )
    converted = keyed.join(
        lookup,
        (F.col("risk_state") == F.col("_lk_state"))
        & (F.col("coverage_cd") == F.col("_lk_cov"))
        & (F.col("limit_key") == F.col("_lk_value")),
        "left",
    )
    return converted.select(
        "pol_sql_key",
        "policy_number",
        keys.int_or_zero("unit").alias("unit"),
        "coverage_cd",
        "risk_state",
        "limit_key",
        "rater_limit",
        "cov_premium_amt",
        "cov_beg_ts",
        "cov_end_ts",
        "pol_beg_ts",
        "pol_end_ts",
        *([F.col("_lk_value").isNotNull().alias("limit_matched")] if with_match else []),
    )


def _limit_columns(codes: Sequence[str]) -> list[str]:
    return [f"{c}_Limit" for c in codes] + [f"{c}_System_Prem" for c in codes]


def pivot_coverages(
    versions: DataFrame, grain: Sequence[str], codes: Sequence[str] = COVERAGE_CODES
) -> DataFrame:
    """One row per ``grain`` with a ``<code>_Limit`` and ``<code>_System_Prem`` per coverage.

    Only rows with a limit or a premium take part; the limit cell is the greatest text and
    the premium cell the greatest amount.  Repeated rows cannot change a ``max``, so no
    de-duplication pass is needed.
    """
    priced = versions.filter(F.col("rater_limit").isNotNull() | F.col("cov_premium_amt").isNotNull())
    wide = pivot_measures(
        spread(priced, "pol_sql_key", "unit"),
        list(grain),
        "coverage_cd",
        list(codes),
        {"rater_limit": "Limit", "cov_premium_amt": "System_Prem"},
    )
    return wide


def inforce_coverages(
    book: Book,
    states: Sequence[str] | None = None,
    eval_date: DateLike = DEFAULT_EVAL_DATE,
    *,
    grain: str = "bounds",
) -> DataFrame:
    """Rater limits and system premiums per in-force vehicle, one column per coverage.

    ``grain="bounds"`` keeps a row per vehicle and validity bounds, as the rater extract
    does; ``grain="vehicle"`` gives one row per vehicle.
    """
    versions = inforce_coverage_versions(book, states, eval_date)
    base = ["pol_sql_key", "policy_number", "unit", "risk_state"]
    bounds = ["pol_beg_ts", "pol_end_ts", "cov_beg_ts", "cov_end_ts"]
    grain_cols = base + (bounds if grain == "bounds" else [])
    wide = pivot_coverages(versions, grain_cols)
    return wide.select(
        keys.policy_id("pol_sql_key").alias("pol_num"),
        keys.policy_symbol("policy_number").alias("pol_symbol"),
        "unit",
        *_limit_columns(COVERAGE_CODES),
        *(bounds if grain == "bounds" else []),
        "risk_state",
        F.col("policy_number").alias("pre_split_pol_num"),
        "pol_sql_key",
    )


def vehicle_limits(
    book: Book, states: Sequence[str] | None = None, eval_date: DateLike = DEFAULT_EVAL_DATE
) -> DataFrame:
    """Exactly one row per in-force (policy term, unit): the ``<code>_Limit`` and
    ``<code>_System_Prem`` columns over all the vehicle's coverage rows, with the
    greatest ``risk_state`` among them.  Joining it to vehicles cannot repeat a vehicle."""
    versions = inforce_coverage_versions(book, states, eval_date)
    priced = versions.filter(F.col("rater_limit").isNotNull() | F.col("cov_premium_amt").isNotNull())
    return pivot_measures(
        spread(priced, "pol_sql_key", "unit"),
        ["pol_sql_key", "unit"],
        "coverage_cd",
        list(COVERAGE_CODES),
        {"rater_limit": "Limit", "cov_premium_amt": "System_Prem"},
        extra=[F.max("risk_state").alias("risk_state")],
    )


def coverage_domain(
    book: Book, states: Sequence[str] | None = None, eval_date: DateLike = DEFAULT_EVAL_DATE
) -> DataFrame:
    """The limit and premium column names an extract will carry, comma separated.

    Only the distinct coverage codes (a small, bounded domain) are gathered in one row.
    """
    codes = inforce_coverage_versions(book, states, eval_date).select("coverage_cd").distinct()
    listed = codes.agg(F.sort_array(F.collect_list("coverage_cd")).alias("codes"))

    def names(suffix: str):
        return F.when(
            F.size("codes") > 0,
            F.array_join(F.transform("codes", lambda c: F.concat(c, F.lit(suffix))), ","),
        )

    return listed.select(
        names("_Limit").alias("limit_columns"), names("_System_Prem").alias("premium_columns")
    )
