"""How the book moves: what changed between two evaluation dates, every change of a term's
premium, and the unbroken spans for which policies have had cover.

All three read each history table once and turn versions into events or flags, so that hash
aggregates with map-side combine do the work and no history is expanded to one row per date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook import DEFAULT_EVAL_DATE
from ratebook.functions import keys, rules
from ratebook.operators.reshape import spread
from ratebook.operators.temporal import as_date, covers, in_term, match_versions
from ratebook.plans import inforce
from ratebook.sources.tables import Book

PREVIOUS_EVAL_DATE = "2023-04-30"
MONEY = "decimal(22,2)"


def policy_across_terms(pol_sql_key: Column | str) -> Column:
    """A policy's symbol and serial, which stay the same when it renews."""
    return F.substring(keys.col(pol_sql_key), 1, 10)


def is_cancelled() -> Column:
    return F.coalesce(rules.code("und_code5") == F.lit("Cancelled"), F.lit(False))


def inforce_book_changes(
    book: Book,
    states: Sequence[str] | None = None,
    old_date=PREVIOUS_EVAL_DATE,
    new_date=DEFAULT_EVAL_DATE,
) -> DataFrame:
    """One row per vehicle in force on either date: added, dropped, renewed or kept, with its
    system premium on both.

    A version pair is in force on a date if the policy row and its child row both are, so both
    dates are read off the same pairs of versions."""
    dates = {"old": old_date, "new": new_date}
    p = book.policy_hist
    terms = {f"pol_{d}": in_term("policy_eff_date", "policy_exp_date", at) for d, at in dates.items()}
    pol = p.filter(
        p.risk_state.isin(inforce._states(states))
        & (terms["pol_old"] | terms["pol_new"])
        & inforce.not_cancelled()
        & ~keys.is_test_policy("policy_number")
    ).select(
        "pol_sql_key",
        "risk_state",
        (F.col("data_source_cc") == inforce.SOURCE_SYSTEM).alias("pol_rated"),
        F.col("hist_beg_eff_ts").alias("pol_beg_ts"),
        F.col("hist_end_eff_ts").alias("pol_end_ts"),
        *[on.alias(name) for name, on in terms.items()],
    )

    def versions(table: DataFrame, coverage: Column, premium: Column) -> DataFrame:
        on = {f"own_{d}": covers("hist_beg_eff_ts", "hist_end_eff_ts", at) for d, at in dates.items()}
        return table.filter((F.col("data_source_cc") == inforce.SOURCE_SYSTEM) & (on["own_old"] | on["own_new"])).select(
            "pol_sql_key",
            keys.int_or_zero("unit").alias("unit"),
            coverage.alias("coverage_cd"),
            premium.alias("premium"),
            F.col("hist_end_eff_ts").alias("own_end_ts"),
            *[c.alias(name) for name, c in on.items()],
        )

    # Vehicle rows have no coverage code, which coverage rows always have.
    nothing = F.lit(None)
    rows = versions(book.vehicle_hist, nothing.cast("string"), nothing.cast("decimal(12,2)")).union(
        versions(book.coverage_hist, F.col("coverage_cd"), F.col("cov_premium_amt"))
    )
    pairs = match_versions(pol, rows, "pol_sql_key", "pol_beg_ts", "pol_end_ts", "own_end_ts")
    vehicle = F.col("coverage_cd").isNull() & F.col("pol_rated")
    both = {d: F.col(f"pol_{d}") & F.col(f"own_{d}") for d in dates}
    per_coverage = spread(pairs, "pol_sql_key", "unit").groupBy("pol_sql_key", "unit", "coverage_cd").agg(
        *[F.max(F.when(on & vehicle, F.col("risk_state"))).alias(f"{d}_state") for d, on in both.items()],
        *[F.max(F.when(on, F.col("premium"))).alias(f"{d}_premium") for d, on in both.items()],
    )
    per_term = per_coverage.groupBy("pol_sql_key", "unit").agg(
        *[F.max(f"{d}_state").alias(f"{d}_state") for d in dates],
        *[F.sum(f"{d}_premium").alias(f"{d}_premium") for d in dates],
    )
    old, new = F.col("old_state").isNotNull(), F.col("new_state").isNotNull()
    per_vehicle = (
        per_term.filter(old | new)
        .groupBy(policy_across_terms("pol_sql_key").alias("policy"), "unit")
        .agg(
            F.max("old_state").alias("old_state"),
            F.max("new_state").alias("new_state"),
            F.max(old & new).alias("same_term"),
            F.sum(F.when(old, F.col("old_premium"))).cast(MONEY).alias("old_premium"),
            F.sum(F.when(new, F.col("new_premium"))).cast(MONEY).alias("new_premium"),
        )
    )
    status = F.when(~old, "added").when(~new, "dropped").when(~F.col("same_term"), "renewed").otherwise("kept")
    return per_vehicle.select(
        "policy",
        "unit",
        F.coalesce("new_state", "old_state").alias("risk_state"),
        status.alias("status"),
        "old_premium",
        "new_premium",
    )


def _in_effect(df: DataFrame) -> DataFrame:
    """Rows with ``beg`` and ``end`` of the time they are in effect; an open end is NULL."""
    end = F.col("hist_end_eff_ts")
    timed = df.withColumns(
        {"beg": F.col("hist_beg_eff_ts"), "end": F.when(F.to_date(end) != as_date("9999-12-31"), end)}
    )
    return timed.filter(F.col("end").isNull() | (F.col("beg") < F.col("end")))


def premium_transactions(book: Book) -> DataFrame:
    """Every change of a policy term's premium: when, from what to what, and by which job.

    Each coverage's versions become steps of its premium (the greatest where versions overlap),
    and cancelled policy versions become intervals.  A running sum over a term's steps then gives
    its premium at every instant at which something begins or ends."""
    live = ~keys.is_test_policy("pol_sql_key")
    c = book.coverage_hist
    priced = _in_effect(c.filter((c.data_source_cc == inforce.SOURCE_SYSTEM) & live & c.cov_premium_amt.isNotNull()))
    versions = priced.groupBy("pol_sql_key", keys.int_or_zero("unit").alias("unit"), "coverage_cd").agg(
        F.collect_set(F.struct("beg", "end", F.col("cov_premium_amt").alias("premium"))).alias("versions")
    )
    instants = F.array_sort(F.array_compact(F.array_distinct(F.concat("versions.beg", "versions.end"))))

    def premium_at(at: Column) -> Column:
        held = F.filter("versions", lambda v: (v["beg"] <= at) & (v["end"].isNull() | (v["end"] > at)))
        return F.coalesce(F.array_max(F.transform(held, lambda v: v["premium"])), F.lit(0)).cast(MONEY)

    levels = versions.select("pol_sql_key", F.transform(instants, lambda t: F.struct(t.alias("at"), premium_at(t).alias("level"))).alias("levels"))

    def step(level: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("levels", i - 1)["level"]).otherwise(F.lit(0))
        return F.struct(level["at"].alias("change_ts"), (level["level"] - before).alias("premium"), F.lit(0).alias("cancelled"))

    steps = levels.select("pol_sql_key", F.inline(F.transform("levels", step)))
    ended = _in_effect(book.policy_hist.filter(live & is_cancelled()))
    edges = F.array(
        F.struct(F.col("beg").alias("change_ts"), F.lit(1).alias("cancelled")),
        F.struct(F.col("end").alias("change_ts"), F.lit(-1).alias("cancelled")),
    )
    cancelled = ended.select("pol_sql_key", F.inline(edges)).filter(F.col("change_ts").isNotNull())
    events = steps.unionByName(cancelled.withColumn("premium", F.lit(0).cast(MONEY)))
    moments = events.groupBy("pol_sql_key", "change_ts").agg(F.sum("premium").alias("premium"), F.sum("cancelled").alias("cancelled"))
    term = Window.partitionBy("pol_sql_key").orderBy("change_ts")
    after = F.when(F.sum("cancelled").over(term) > 0, F.lit(0)).otherwise(F.sum("premium").over(term)).cast(MONEY)
    running = moments.select("pol_sql_key", "change_ts", after.alias("premium_after"))
    changes = running.withColumn("premium_before", F.lag("premium_after", 1, 0).over(term).cast(MONEY)).filter(
        F.col("premium_before") != F.col("premium_after")
    )
    jobs = book.policy_jobs.groupBy(F.rtrim("policy_number").alias("_policy"), F.col("tran_proc_ts").alias("_at")).agg(F.min("job_nbr").alias("job_nbr"))
    of_job = (policy_across_terms("pol_sql_key") == F.col("_policy")) & (F.col("change_ts") == F.col("_at"))
    return changes.join(jobs, of_job, "left").select("pol_sql_key", "change_ts", "premium_before", "premium_after", "job_nbr")


def continuous_tenure(book: Book) -> DataFrame:
    """The spans of days for which each policy had cover without a gap, across renewals.

    A term covers its days up to expiry, or to the day on which it was first cancelled."""
    p = book.policy_hist
    terms = (
        p.filter(
            (p.data_source_cc == inforce.SOURCE_SYSTEM)
            & p.policy_eff_date.isNotNull()
            & p.policy_exp_date.isNotNull()
            & ~keys.is_test_policy("pol_sql_key")
        )
        .groupBy("pol_sql_key", "policy_eff_date", "policy_exp_date")
        .agg(F.min(F.when(is_cancelled(), F.to_date("hist_beg_eff_ts"))).alias("cancelled"))
    )
    first_cancelled = F.min("cancelled").over(Window.partitionBy("pol_sql_key"))
    covered = terms.select(
        policy_across_terms("pol_sql_key").alias("policy"),
        "pol_sql_key",
        F.col("policy_eff_date").alias("beg"),
        F.least("policy_exp_date", first_cancelled).alias("end"),
    ).filter(F.col("beg") < F.col("end"))
    by_start = Window.partitionBy("policy").orderBy("beg", "end", "pol_sql_key")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = covered.withColumn("begins", F.when(reached >= F.col("beg"), 0).otherwise(1))
    spans = begins.withColumn("span", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("policy", "span").agg(
        F.min("beg").alias("span_start"), F.max("end").alias("span_end"), F.count_distinct("pol_sql_key").alias("terms")
    ).drop("span")
