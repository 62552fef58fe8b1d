"""Book-level measures: size of the in-force book, its limit and premium mix, snapshots
over time, cohorts, and the second rater's premium change against the filed change."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook import DEFAULT_EVAL_DATE
from ratebook.functions import keys, rules
from ratebook.functions.limits import COVERAGE_CODES
from ratebook.operators.reshape import spread
from ratebook.operators.temporal import as_date, match_versions
from ratebook.plans import inforce
from ratebook.sources.tables import Book


# Month ends whose coverage one number holds.
MASK_BITS = 60


def inforce_counts_by_state(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """Policies, vehicles and rated drivers in force per state."""
    v = inforce.inforce_vehicle_versions(book, states, eval_date).select(
        "risk_state", "pol_sql_key", "unit", F.lit(None).cast("bigint").alias("driver_id"), F.lit(1).alias("is_v")
    )
    d = inforce.rated_driver_versions(book, states, eval_date).select(
        "risk_state", "pol_sql_key", F.lit(None).cast("int").alias("unit"), "driver_id", F.lit(0).alias("is_v")
    )
    both = v.unionByName(d)
    is_v = F.col("is_v") == 1
    return both.groupBy("risk_state").agg(
        F.count_distinct("pol_sql_key").alias("policies"),
        F.count_distinct(F.when(is_v, F.struct("pol_sql_key", "unit"))).alias("vehicles"),
        F.sum("is_v").cast("bigint").alias("vehicle_rows"),
        F.count_distinct(F.when(~is_v, F.struct("pol_sql_key", "driver_id"))).alias("drivers"),
        F.sum(1 - F.col("is_v")).cast("bigint").alias("driver_rows"),
    )


def month_ends(first: str, last: str) -> list[dt.date]:
    """Last day of every month from ``first`` to ``last`` (``YYYY-MM``), inclusive."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def inforce_monthly_snapshots(
    book: Book,
    first_month: str = "2022-01",
    last_month: str = "2024-06",
    states: Sequence[str] | None = None,
) -> DataFrame:
    """The in-force vehicle book at every month end of a period, by state.

    Each vehicle version is matched to its policy version once.  The month ends that both the
    term and the vehicle version cover are bits of a number, so a vehicle stays one row.
    """
    ends = month_ends(first_month, last_month)
    p, v = book.policy_hist, book.vehicle_hist
    first, last = (F.lit(d) for d in (ends[0], ends[-1]))
    pol = p.filter(
        (p.data_source_cc == inforce.SOURCE_SYSTEM)
        & p.risk_state.isin(inforce._states(states))
        & (p.policy_eff_date <= last)
        & (p.policy_exp_date > first)
        & inforce.not_cancelled()
        & ~keys.is_test_policy("policy_number")
    ).select(
        "pol_sql_key",
        "risk_state",
        "policy_eff_date",
        "policy_exp_date",
        F.col("hist_beg_eff_ts").alias("pol_beg_ts"),
        F.col("hist_end_eff_ts").alias("pol_end_ts"),
    )
    veh = v.filter(
        (v.data_source_cc == inforce.SOURCE_SYSTEM)
        & (v.hist_beg_eff_ts <= F.to_timestamp_ntz(last))
        & (v.hist_end_eff_ts >= F.to_timestamp_ntz(first))
    ).select(
        "pol_sql_key",
        keys.int_or_zero("unit").alias("unit"),
        F.col("hist_beg_eff_ts").alias("veh_beg_ts"),
        F.col("hist_end_eff_ts").alias("veh_end_ts"),
    )
    matched = match_versions(pol, veh, "pol_sql_key", "pol_beg_ts", "pol_end_ts", "veh_end_ts")

    def covers(d: dt.date) -> Column:
        at = F.to_timestamp_ntz(F.lit(d))
        term = (F.col("policy_eff_date") <= F.lit(d)) & (F.col("policy_exp_date") > F.lit(d))
        return term & (F.col("veh_beg_ts") <= at) & (F.col("veh_end_ts") >= at)

    def held(i: int) -> Column:
        return F.shiftright(f"months_{i // MASK_BITS}", i % MASK_BITS).bitwiseAND(F.lit(1))

    masks = {
        f"months_{first // MASK_BITS}": reduce(
            add, [F.when(covers(d), F.lit(1 << i).cast("long")).otherwise(0) for i, d in enumerate(ends[first : first + MASK_BITS])]
        )
        for first in range(0, len(ends), MASK_BITS)
    }
    either = [F.bit_or(m).alias(m) for m in masks]
    pairs = matched.select("risk_state", "pol_sql_key", "unit", *[mask.alias(m) for m, mask in masks.items()])
    vehicles = spread(pairs, "pol_sql_key", "unit").groupBy("risk_state", "pol_sql_key", "unit").agg(*either)
    counted = [F.sum(F.when(F.col("unit").isNotNull(), held(i)).otherwise(0)).alias(f"vehicles_{i}") for i in range(len(ends))]
    policies = vehicles.groupBy("risk_state", "pol_sql_key").agg(*either, *counted)
    months = F.array(
        *[
            F.struct(F.lit(d).alias("eval_date"), F.col(f"vehicles_{i}").alias("vehicles"), F.col(f"policies_{i}").alias("policies"))
            for i, d in enumerate(ends)
        ]
    )
    totals = policies.groupBy("risk_state").agg(
        *[F.sum(f"vehicles_{i}").alias(f"vehicles_{i}") for i in range(len(ends))],
        *[F.sum(held(i)).alias(f"policies_{i}") for i in range(len(ends))],
    )
    found = totals.select("risk_state", F.inline(months)).filter(F.col("policies") > 0)
    return found.select("eval_date", "risk_state", "vehicles", "policies")


def cohort_inforce(
    book: Book,
    states: Sequence[str] | None = ("MD",),
    eval_date=DEFAULT_EVAL_DATE,
    *,
    effective_from=None,
    effective_to=None,
    vehicle_types: Sequence[str] | None = None,
    policy_keys: Sequence[str] | None = None,
) -> DataFrame:
    """In-force vehicles narrowed to a cohort: term effective dates in [from, to), vehicle
    types and chosen policy terms.  An omitted option keeps everything."""
    pairs = inforce.vehicle_pairs(book, states, eval_date, vehicle_columns=["vehicle_type"])
    cond = F.lit(True)
    if effective_from is not None:
        cond = cond & (F.col("policy_eff_date") >= as_date(effective_from))
    if effective_to is not None:
        cond = cond & (F.col("policy_eff_date") < as_date(effective_to))
    if vehicle_types is not None:
        cond = cond & F.col("vehicle_type").isin(list(vehicle_types))
    if policy_keys is not None:
        cond = cond & F.col("pol_sql_key").isin(list(policy_keys))
    return pairs.filter(cond).select(
        "pol_sql_key",
        keys.policy_id("pol_sql_key").alias("policy_id"),
        keys.policy_symbol("policy_number").alias("policy_symbol"),
        "unit",
        "risk_state",
        "veh_beg_ts",
        "veh_end_ts",
        "pol_beg_ts",
        "pol_end_ts",
        "policy_eff_date",
        "vehicle_type",
    )


def inforce_vehicle_types(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """In-force vehicles per state and vehicle type, marking the driver-rated types."""
    pairs = inforce.vehicle_pairs(book, states, eval_date, vehicle_columns=["vehicle_type"])
    return pairs.groupBy("risk_state", "vehicle_type").agg(
        F.count_distinct("pol_sql_key", "unit").alias("vehicles")
    ).withColumn(
        "driver_rated", F.coalesce(F.col("vehicle_type").isin(rules.DRIVER_RATED_TYPES), F.lit(False))
    )


def limit_mix_by_state(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """Vehicles and premium at each rater limit, per state and coverage."""
    cv = spread(inforce.inforce_coverage_versions(book, states, eval_date), "pol_sql_key", "unit").distinct()
    return cv.groupBy("risk_state", "coverage_cd", "rater_limit").agg(
        F.count_distinct("pol_sql_key", "unit").alias("vehicles"),
        F.sum("cov_premium_amt").alias("premium"),
    )


def inforce_premium_by_state_coverage(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """Total in-force system premium and priced rows per state and coverage."""
    cov = inforce.inforce_coverages(book, states, eval_date)
    cells = F.array(
        *[F.struct(F.lit(c).alias("coverage_cd"), F.col(f"{c}_System_Prem").alias("premium")) for c in COVERAGE_CODES]
    )
    long = cov.select("risk_state", F.inline(cells))
    return (
        long.groupBy("risk_state", "coverage_cd")
        .agg(F.sum("premium").alias("total_premium"), F.count("premium").alias("priced_rows"))
        .filter(F.col("priced_rows") > 0)
    )


def _priced(book: Book, eval_date) -> DataFrame:
    rp = book.rater_premiums
    return rp.filter(
        (F.col("eval_date") == as_date(eval_date))
        & F.col("current_prem").isNotNull()
        & F.col("proposed_prem").isNotNull()
    )


def _change(current: str = "current_total", proposed: str = "proposed_total") -> F.Column:
    cur = F.col(current).cast("double")
    return F.when(cur != 0, F.col(proposed).cast("double") / cur - 1)


def _totals(df: DataFrame, by: list[str], count_name: str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.sum("current_prem").alias("current_total"),
        F.sum("proposed_prem").alias("proposed_total"),
        F.count(F.lit(1)).alias(count_name),
    )


def filed_change_in_effect(book: Book, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    """Per state, the latest filed rate change effective on or before the date."""
    rf = book.rate_filings.filter(F.col("effective_date") <= as_date(eval_date))
    latest = rf.groupBy("st_abb").agg(F.max(F.struct("effective_date", "filing_id", "filed_change")).alias("_f"))
    return latest.select("st_abb", F.col("_f.filed_change").alias("filed_change"))


def rate_change_check(book: Book, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    """Per state, the book's indicated premium change against the filed change in effect."""
    totals = _totals(_priced(book, eval_date), ["st_abb"], "_rows")
    filed = filed_change_in_effect(book, eval_date)
    out = totals.join(filed, "st_abb", "left").withColumn("indicated_change", _change())
    return out.select(
        "st_abb",
        "current_total",
        "proposed_total",
        "indicated_change",
        "filed_change",
        (F.col("indicated_change") - F.col("filed_change").cast("double")).alias("difference"),
    )


def rate_change_by_policy(book: Book, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    """Per policy term, the premium change the second rater proposes."""
    totals = _totals(_priced(book, eval_date), ["st_abb", "pol_sql_key"], "coverages")
    return totals.select(
        "st_abb", "pol_sql_key", "current_total", "proposed_total", _change().alias("change"), "coverages"
    )


def rate_dislocation(book: Book, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    """Policy terms per state in bands of 5 % of the change that the proposed premiums bring.

    Bands are worked out in whole cents, so a change of exactly 5 % begins a band.  Terms without
    a current premium have no change and are left out."""
    terms = rate_change_by_policy(book, eval_date).filter(F.col("current_total") > 0)
    cents = terms.withColumns({c: (F.col(f"{c}_total") * 100).cast("long") for c in ("current", "proposed")})
    twentieths = cents.withColumn("steps", 20 * (F.col("proposed") - F.col("current")))
    band = F.expr("5 * ((steps - pmod(steps, current)) div current)").cast("int")
    return twentieths.groupBy("st_abb", band.alias("band_pct")).agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("current_total").cast("decimal(22,2)").alias("current_total"),
        F.sum("proposed_total").cast("decimal(22,2)").alias("proposed_total"),
        F.min("change").alias("min_change"),
        F.max("change").alias("max_change"),
    )


def rate_change_by_state_coverage(book: Book, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    """Per state and coverage, the second rater's indicated premium change."""
    totals = _totals(_priced(book, eval_date), ["st_abb", "coverage_cd"], "rows")
    return totals.select(
        "st_abb", "coverage_cd", "current_total", "proposed_total", _change().alias("change"), "rows"
    )



def system_vs_rater_premium(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """Per vehicle coverage, the system premium in force beside the second rater's current
    premium on the same date, to find where the rater's inputs do not reproduce today's
    premium.

    ``status`` is ``match`` (both present and equal), ``differs`` (both present otherwise),
    ``rater_only`` or ``system_only``.  The system premium is the greatest in-force premium
    of the vehicle's coverage; copies of a rater row count once.
    """
    key = ["pol_sql_key", "unit", "coverage_cd"]
    system = (
        inforce.inforce_coverage_versions(book, states, eval_date)
        .groupBy(*key)
        .agg(F.max("cov_premium_amt").alias("system_prem"), F.max("risk_state").alias("_state"))
        .withColumn("_sys", F.lit(True))
    )
    rp = book.rater_premiums
    rater = (
        rp.filter((F.col("eval_date") == as_date(eval_date)) & rp.st_abb.isin(inforce._states(states)))
        .select("st_abb", "pol_sql_key", keys.int_or_zero("unit").alias("unit"), "coverage_cd", "current_prem")
        .distinct()
        .withColumn("_rat", F.lit(True))
    )
    both = system.join(rater, key, "full")
    sys_p, rat_p = F.col("system_prem"), F.col("current_prem")
    status = (
        F.when(F.col("_sys").isNull(), F.lit("rater_only"))
        .when(F.col("_rat").isNull(), F.lit("system_only"))
        .when(sys_p.isNotNull() & rat_p.isNotNull() & (sys_p == rat_p), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return both.select(
        F.coalesce("st_abb", "_state").alias("st_abb"),
        *key,
        "system_prem",
        "current_prem",
        (rat_p - sys_p).alias("difference"),
        status.alias("status"),
    )


def rate_change_by_filing(book: Book, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    """Per state and filing, the second rater's indicated change for the terms that filing
    applies to: the filing in effect on the term's effective date.

    A book evaluated on one date mixes terms written under two rate changes; attributing
    each term to its own filing checks each change separately.  The term's effective date
    comes from its policy history (greatest if versions disagree).  Terms with no policy
    history or effective before every filing of their state fall under a NULL filing.
    """
    priced = _priced(book, eval_date)
    terms = book.policy_hist.groupBy("pol_sql_key").agg(F.max("policy_eff_date").alias("term_eff_date"))
    dated = priced.join(terms, "pol_sql_key", "left")
    filings = book.rate_filings.select(
        F.col("st_abb").alias("_f_state"), "filing_id", "effective_date", "filed_change"
    ).distinct()
    per_date = dated.select("st_abb", "term_eff_date").distinct()
    applicable = (
        per_date.join(
            filings,
            (F.col("_f_state") == F.col("st_abb")) & (F.col("effective_date") <= F.col("term_eff_date")),
            "left",
        )
        .groupBy("st_abb", "term_eff_date")
        .agg(F.max(F.struct("effective_date", "filing_id", "filed_change")).alias("_f"))
        .select("st_abb", "term_eff_date", F.col("_f.filing_id").alias("filing_id"), F.col("_f.filed_change").alias("filed_change"))
    )
    tagged = dated.join(applicable, ["st_abb", "term_eff_date"], "left")
    totals = tagged.groupBy("st_abb", "filing_id").agg(
        F.sum("current_prem").alias("current_total"),
        F.sum("proposed_prem").alias("proposed_total"),
        F.count(F.lit(1)).alias("rows"),
        F.max("filed_change").alias("filed_change"),
    )
    return totals.select(
        "st_abb",
        "filing_id",
        "filed_change",
        "current_total",
        "proposed_total",
        _change().alias("indicated_change"),
        (_change() - F.col("filed_change").cast("double")).alias("difference"),
        "rows",
    )


def premiums_of_book(book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    """The in-force vehicles beside the second rater's premium rows, with what has no partner on
    either side: ``in_book`` marks vehicles in force, ``has_premium`` premium rows."""
    vehicles = (
        inforce.inforce_vehicle_versions(book, states, eval_date)
        .select(F.col("risk_state").alias("st_abb"), "pol_sql_key", "unit")
        .distinct()
        .withColumn("in_book", F.lit(True))
    )
    rp = book.rater_premiums
    premiums = rp.filter((rp.eval_date == as_date(eval_date)) & rp.st_abb.isin(inforce._states(states))).select(
        "st_abb", "pol_sql_key", keys.int_or_zero("unit").alias("unit"), "coverage_cd", "current_prem", "proposed_prem",
        F.lit(True).alias("has_premium"),
    )
    flags = {c: F.coalesce(c, F.lit(False)) for c in ("in_book", "has_premium")}
    return vehicles.join(premiums, ["st_abb", "pol_sql_key", "unit"], "full").withColumns(flags)


def _complete() -> F.Column:
    return F.col("in_book") & F.col("current_prem").isNotNull() & F.col("proposed_prem").isNotNull()


def priced_change(matched: DataFrame, by: list[str]) -> DataFrame:
    """Premium totals and change of the book's vehicles, from rows with both premiums."""
    return _totals(matched.filter(_complete()), by, "rows").withColumn("change", _change())


def unrated_vehicles(matched: DataFrame) -> DataFrame:
    """In-force vehicles without any row that has both premiums, and how many rows they do have."""
    per_vehicle = matched.filter("in_book").groupBy("st_abb", "pol_sql_key", "unit").agg(
        F.count_if("has_premium").alias("premium_rows"), F.max(_complete()).alias("rated")
    )
    return per_vehicle.filter(~F.col("rated")).drop("rated")


def premium_impact(book: Book, matched: DataFrame, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    """Per state: the book's vehicles, how many are rated, their totals, and the indicated change
    against the filed one; ``outside_rows`` counts premium rows of vehicles not in force."""
    per_vehicle = matched.groupBy("st_abb", "pol_sql_key", "unit").agg(
        F.max("in_book").alias("in_book"),
        F.max(_complete()).alias("rated"),
        F.sum(F.when(_complete(), F.col("current_prem"))).alias("current"),
        F.sum(F.when(_complete(), F.col("proposed_prem"))).alias("proposed"),
        F.count_if(F.col("has_premium") & ~F.col("in_book")).alias("outside"),
    )
    money = "decimal(22,2)"
    per_state = per_vehicle.groupBy("st_abb").agg(
        F.count_if("in_book").alias("vehicles"),
        F.count_if("rated").alias("rated_vehicles"),
        F.coalesce(F.sum("current"), F.lit(0)).cast(money).alias("current_total"),
        F.coalesce(F.sum("proposed"), F.lit(0)).cast(money).alias("proposed_total"),
        F.sum("outside").alias("outside_rows"),
    )
    out = per_state.join(filed_change_in_effect(book, eval_date), "st_abb", "left").withColumn("indicated_change", _change())
    return out.select(
        "st_abb",
        "vehicles",
        "rated_vehicles",
        "current_total",
        "proposed_total",
        "indicated_change",
        "filed_change",
        (F.col("indicated_change") - F.col("filed_change").cast("double")).alias("difference"),
        "outside_rows",
    )


def furthest_from_filed_change(
    book: Book, eval_date=DEFAULT_EVAL_DATE, vehicles: int = 25, tolerance: float = 0.001
) -> DataFrame:
    """Of every state that misses its filed change by more than ``tolerance``, the ``vehicles``
    whose premiums do most to cause it, as numbered review cases.

    A vehicle's ``gap`` is its proposed premium less what the filed change makes of its current
    one.  Only gaps in the direction of the state's difference explain it."""
    check = rate_change_check(book, eval_date).filter(F.abs("difference") > tolerance)
    missed = check.select("st_abb", "filed_change", F.signum("difference").alias("direction"))
    sums = (
        _priced(book, eval_date)
        .groupBy("st_abb", "pol_sql_key", keys.int_or_zero("unit").cast("bigint").alias("unit"))
        .agg(F.sum("current_prem").alias("current"), F.sum("proposed_prem").alias("proposed"))
    )
    gap = (F.col("proposed") - F.col("current") * (1 + F.col("filed_change"))).cast("decimal(28,6)")
    moved = sums.join(missed, "st_abb").withColumn("gap", gap).filter(F.signum("gap") == F.col("direction"))
    furthest = [F.abs("gap").desc(), "pol_sql_key", "unit"]
    place = F.row_number().over(Window.partitionBy("st_abb").orderBy(*furthest))
    chosen = moved.withColumn("place", place).filter(F.col("place") <= vehicles)
    types = (
        inforce.vehicle_pairs(book, None, eval_date, vehicle_columns=["vehicle_type"])
        .groupBy("pol_sql_key", "unit")
        .agg(F.max("vehicle_type").alias("veh_type"))
    )
    # A few cases for each state: numbering them in one task is no burden.
    return chosen.join(types, ["pol_sql_key", "unit"], "left").select(
        F.row_number().over(Window.orderBy("st_abb", "place")).cast("bigint").alias("case_no"),
        "veh_type",
        F.substring("pol_sql_key", 1, 3).try_cast("bigint").alias("policy_symbol"),
        "unit",
        F.substring("pol_sql_key", 4, 9).try_cast("bigint").alias("policy_number"),
        "st_abb",
        "gap",
    )
