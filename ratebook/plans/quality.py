"""Data-quality reports over the history tables and the in-force extract.

Every report is an aggregate or a window over a bounded group (one entity's versions),
so nothing is paired up within a policy and no group is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook import DEFAULT_EVAL_DATE
from ratebook.functions import keys, rules
from ratebook.operators.temporal import covers, in_term, match_versions
from ratebook.plans import inforce
from ratebook.sources.tables import HISTORY_TABLES, Book


def entity_of(table: str) -> F.Column:
    """What one version history describes, within a policy term."""
    if table == "policy_hist":
        return F.lit("")
    if table == "vehicle_hist":
        return F.col("unit")
    if table == "driver_hist":
        return F.col("driver_id").cast("string")
    return F.concat(F.col("unit"), F.lit(":"), F.col("coverage_cd"))


def overlapping_intervals(
    df: DataFrame, group: list[str], beg: str, end: str, row: Sequence[str] = ()
) -> DataFrame:
    """Distinct (group, beg, end) intervals that overlap another distinct interval of the
    same group: a.beg < b.end and b.beg < a.end.  Rows with a NULL in any of these columns
    take no part.

    With ``row``, columns that tell rows of one interval apart, all rows of ``df`` are returned
    instead with two more columns: ``repeated``, whether an equal row comes before, and
    ``overlapped``, an interval before it (``beg``, ``end``) that this row's interval overlaps.
    The intervals on both sides of ``overlapped`` are all that overlap.

    Exact for reversed and zero-length intervals too.  Intervals are ordered by the lesser of
    their bounds and then by end, so reversed and zero-length ones come before others that start
    there.  Then an interval overlaps one before it iff the last end so far is after its begin.
    One that overlaps only later intervals has the last end before the first of these, and so is
    found together with it.
    """
    b, e = F.col(beg), F.col(end)
    # Rows without a begin come last, where their end reaches no other row.
    start = F.when(b.isNotNull(), F.least(b, e)).asc_nulls_last()
    ordered = Window.partitionBy(*group).orderBy(start, end, beg, *row)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)

    def as_before(*columns: str) -> F.Column:
        return reduce(and_, [F.lag(c).over(ordered).eqNullSafe(F.col(c)) for c in columns])

    complete = reduce(and_, [F.col(c).isNotNull() for c in (*group, beg, end)])
    last_end = F.max(e).over(before)
    last = F.struct(F.max_by(b, e).over(before).alias(beg), last_end.alias(end))
    # Of equal intervals only the first is compared, so that none overlaps its copies.
    columns = {"overlapped": F.when(complete & ~as_before(beg, end) & (last_end > b), last)}
    if row:
        return df.withColumns(columns | {"repeated": as_before(beg, end, *row)})
    pairs = df.withColumns(columns).filter(F.col("overlapped").isNotNull())
    return pairs.select(*group, F.inline(F.array(F.struct(beg, end), "overlapped"))).distinct()


def row_digest(columns: list[str]) -> dict[str, F.Column]:
    """Two 64-bit hashes that stand for a whole row where rows are compared."""
    # A hash skips NULLs, so whether a value is NULL goes in before it.
    values = [v for c in columns for v in (F.col(c).isNull(), F.col(c))]
    return {f"_hash{seed}": F.xxhash64(F.lit(seed), *values) for seed in (1, 2)}


def _history_issues(table: str, df: DataFrame) -> DataFrame:
    """All issues of one history table from a single shuffle of its rows by entity.

    Only keys, bounds and a digest of the row are shuffled: the other columns matter only for
    telling exact copies from rows that share their bounds.
    """
    base = ["pol_sql_key", "entity", "hist_beg_eff_ts", "hist_end_eff_ts"]
    digest = row_digest(df.columns)
    rows = df.withColumns({"entity": entity_of(table), **digest}).select(*base, *digest)
    marked = overlapping_intervals(rows, base[:2], *base[2:], row=[*digest])
    own, overlapped = F.struct(*base[2:]), F.col("overlapped")

    def issue(name: str, found: F.Column, interval: F.Column = own) -> F.Column:
        return F.when(found, F.struct(interval.alias("interval"), F.lit(name).alias("issue")))

    issues = F.array_compact(
        F.array(
            issue("null_end", F.col("hist_end_eff_ts").isNull()),
            issue("end_before_beg", F.col("hist_end_eff_ts") < F.col("hist_beg_eff_ts")),
            issue("repeated", F.col("repeated")),
            issue("overlap", overlapped.isNotNull()),
            issue("overlap", overlapped.isNotNull(), overlapped),
        )
    )
    found = marked.select(*base[:2], F.inline(issues)).select(*base[:2], "interval.*", "issue").distinct()
    return found.select(F.lit(table).alias("table_name"), *base, "issue")


def history_interval_anomalies(book: Book, tables: Sequence[str] = HISTORY_TABLES) -> DataFrame:
    """Open rows without an end, reversed bounds, overlapping versions and repeated loads."""
    parts = [_history_issues(t, book.table(t)) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_coverage_limits(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """In-force limit keys the lookup cannot convert, with rows, vehicles and premium."""
    cv = inforce.inforce_coverage_versions(book, states, eval_date, with_match=True)
    return (
        cv.filter(~F.col("limit_matched"))
        .groupBy("risk_state", "coverage_cd", "limit_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("pol_sql_key", "unit").alias("vehicles"),
            F.sum("cov_premium_amt").alias("premium"),
        )
    )


def limit_conversion_duplicates(book: Book) -> DataFrame:
    """Lookup keys listed more than once, with the distinct rater values they map to."""
    lc = book.limit_conversion
    grouped = lc.groupBy("st_abb", "gw_cov_peril", "gw_hdb_value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("gw_rater_value")).alias("_values"),
    )
    return grouped.filter(F.col("rows") > 1).select(
        "st_abb",
        "gw_cov_peril",
        "gw_hdb_value",
        "rows",
        F.when(F.size("_values") > 0, F.array_join("_values", "|")).alias("rater_values"),
    )


def driver_age_disagreements(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """Rated drivers whose stored age differs from the age computed at term start."""
    r = inforce.rated_driver_versions(book, states, eval_date)
    return r.filter(
        F.col("stored_age").isNotNull() & F.col("calc_age").isNotNull() & (F.col("stored_age") != F.col("calc_age"))
    ).select(
        "pol_sql_key",
        "driver_id",
        "drv_beg_ts",
        "stored_age",
        "calc_age",
        (F.col("stored_age") - F.col("calc_age")).cast("decimal(7,1)").alias("difference"),
    )


def vehicle_limit_fanout(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """In-force vehicles matching more than one in-force limits row."""
    vehicles = inforce.inforce_vehicle_versions(book, states, eval_date).select("pol_sql_key", "unit")
    cov = inforce.inforce_coverages(book, states, eval_date)
    per_vehicle = cov.groupBy("pol_sql_key", "unit").agg(
        F.count(F.lit(1)).alias("limit_rows"),
        F.count_distinct("cov_beg_ts", "cov_end_ts").alias("bound_sets"),
    )
    return per_vehicle.filter(F.col("limit_rows") > 1).join(vehicles, ["pol_sql_key", "unit"], "left_semi")


def duplicate_inforce_vehicles(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """Vehicles appearing more than once in the in-force snapshot."""
    v = inforce.inforce_vehicle_versions(book, states, eval_date)
    return (
        v.groupBy("pol_sql_key", "unit")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("veh_beg_ts", "veh_end_ts", "pol_beg_ts", "pol_end_ts").alias("version_pairs"),
        )
        .filter(F.col("rows") > 1)
    )


def late_cancellation_drops(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """Vehicles dropped from a snapshot only because their row matches a later cancelled
    policy version, although a policy version in force on the date is not cancelled."""
    p = book.policy_hist
    v = book.vehicle_hist
    vehicles = v.filter(
        (v.data_source_cc == inforce.SOURCE_SYSTEM) & covers("hist_beg_eff_ts", "hist_end_eff_ts", eval_date)
    ).select("pol_sql_key", "unit", F.col("hist_end_eff_ts").alias("veh_end_ts"))
    live = p.filter(
        (p.data_source_cc == inforce.SOURCE_SYSTEM)
        & p.risk_state.isin(inforce._states(states))
        & in_term("policy_eff_date", "policy_exp_date", eval_date)
        & covers("hist_beg_eff_ts", "hist_end_eff_ts", eval_date)
        & inforce.not_cancelled()
        & ~keys.is_test_policy("policy_number")
    ).select("pol_sql_key")
    cancelled = p.filter(rules.code("und_code5") == "Cancelled").select(
        "pol_sql_key",
        F.col("hist_beg_eff_ts").alias("cancel_beg_ts"),
        F.col("hist_end_eff_ts").alias("cancel_end_ts"),
    )
    hits = match_versions(cancelled, vehicles, "pol_sql_key", "cancel_beg_ts", "cancel_end_ts", "veh_end_ts")
    return (
        hits.join(live, "pol_sql_key", "left_semi")
        .select("pol_sql_key", keys.int_or_zero("unit").alias("unit"), "cancel_beg_ts")
        .distinct()
    )


def rating_code_exceptions(book: Book) -> DataFrame:
    """Per state, policy versions whose prior BI limit is Unknown or whose payment type is ERROR."""
    p = book.policy_hist
    return p.groupBy("risk_state").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(rules.prior_bi_code("prior_bi_limit") == rules.UNKNOWN, 1)).alias("unknown_prior_bi"),
        F.count(F.when(rules.payment_type("ars_bill_class") == "ERROR", 1)).alias("error_payment_type"),
    )
