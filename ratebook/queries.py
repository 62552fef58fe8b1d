"""One entry point per named query: ``name(spark, path, **params) -> DataFrame``.

``path`` is a folder holding the book's tables as ``<table>.parquet``.  Parameters default
to the whole book (all states) on the standard evaluation date; see each plan for what the
query returns.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ratebook import DEFAULT_EVAL_DATE
from ratebook.plans import book, inforce, movement, quality, situations
from ratebook.session import output_root
from ratebook.sources.tables import load_book


def inforce_policy_versions(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return inforce.inforce_policy_versions(load_book(spark, path), states, eval_date)


def inforce_vehicle_versions(spark: SparkSession, path: str, states=("MD",), eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return inforce.inforce_vehicle_versions(load_book(spark, path), states, eval_date)


def rated_driver_versions(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return inforce.rated_driver_versions(load_book(spark, path), states, eval_date)


def inforce_coverage_versions(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return inforce.inforce_coverage_versions(load_book(spark, path), states, eval_date)


def inforce_coverages(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return inforce.inforce_coverages(load_book(spark, path), states, eval_date)


def inforce_coverages_by_vehicle(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return inforce.inforce_coverages(load_book(spark, path), states, eval_date, grain="vehicle")


def coverage_domain(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return inforce.coverage_domain(load_book(spark, path), states, eval_date)


def vehicle_driver_alignment(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return situations.vehicle_driver_alignment(load_book(spark, path), states, eval_date)


def inforce_vehicles(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return situations.inforce_vehicles(load_book(spark, path), states, eval_date)


def inforce_drivers(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return situations.inforce_drivers(load_book(spark, path), states, eval_date)


def rating_situations(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return situations.rating_situations(load_book(spark, path), states, eval_date)


def premium_table(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return situations.premium_table(load_book(spark, path), states, eval_date)


def premium_template_unmatched(spark: SparkSession, path: str) -> DataFrame:
    return situations.premium_template_unmatched(load_book(spark, path))


def stored_vs_counted(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return situations.stored_vs_counted(load_book(spark, path), states, eval_date)


def history_interval_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return quality.history_interval_anomalies(load_book(spark, path))


def unmapped_coverage_limits(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return quality.unmapped_coverage_limits(load_book(spark, path), states, eval_date)


def limit_conversion_duplicates(spark: SparkSession, path: str) -> DataFrame:
    return quality.limit_conversion_duplicates(load_book(spark, path))


def driver_age_disagreements(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return quality.driver_age_disagreements(load_book(spark, path), states, eval_date)


def vehicle_limit_fanout(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return quality.vehicle_limit_fanout(load_book(spark, path), states, eval_date)


def duplicate_inforce_vehicles(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return quality.duplicate_inforce_vehicles(load_book(spark, path), states, eval_date)


def late_cancellation_drops(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return quality.late_cancellation_drops(load_book(spark, path), states, eval_date)


def rating_code_exceptions(spark: SparkSession, path: str) -> DataFrame:
    return quality.rating_code_exceptions(load_book(spark, path))


def inforce_counts_by_state(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.inforce_counts_by_state(load_book(spark, path), states, eval_date)


def inforce_vehicle_types(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.inforce_vehicle_types(load_book(spark, path), states, eval_date)


def limit_mix_by_state(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.limit_mix_by_state(load_book(spark, path), states, eval_date)


def inforce_premium_by_state_coverage(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.inforce_premium_by_state_coverage(load_book(spark, path), states, eval_date)


def inforce_monthly_snapshots(
    spark: SparkSession, path: str, first_month="2022-01", last_month="2024-06", states=None
) -> DataFrame:
    return book.inforce_monthly_snapshots(load_book(spark, path), first_month, last_month, states)


def cohort_inforce(spark: SparkSession, path: str, states=("MD",), eval_date=DEFAULT_EVAL_DATE, **cohort) -> DataFrame:
    return book.cohort_inforce(load_book(spark, path), states, eval_date, **cohort)


def rate_change_check(spark: SparkSession, path: str, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.rate_change_check(load_book(spark, path), eval_date)


def rate_change_by_policy(spark: SparkSession, path: str, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.rate_change_by_policy(load_book(spark, path), eval_date)


def rate_change_by_state_coverage(spark: SparkSession, path: str, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.rate_change_by_state_coverage(load_book(spark, path), eval_date)


def _job_output(spark: SparkSession, job: str, path: str) -> str:
    """A stable folder per job and input book under the session's output folder.

    The name ends in a digest of the book's whole path, so books whose folders have the same
    name do not share one."""
    whole = os.path.normpath(path)
    digest = hashlib.sha256(whole.encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), job, f"{os.path.basename(whole)}-{digest}")


def system_vs_rater_premium(spark: SparkSession, path: str, states=None, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.system_vs_rater_premium(load_book(spark, path), states, eval_date)


def rate_change_by_filing(spark: SparkSession, path: str, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.rate_change_by_filing(load_book(spark, path), eval_date)


def rate_dislocation(spark: SparkSession, path: str, eval_date=DEFAULT_EVAL_DATE) -> DataFrame:
    return book.rate_dislocation(load_book(spark, path), eval_date)


def inforce_book_changes(
    spark: SparkSession, path: str, states=None, old_date=movement.PREVIOUS_EVAL_DATE, new_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    return movement.inforce_book_changes(load_book(spark, path), states, old_date, new_date)


def premium_transactions(spark: SparkSession, path: str) -> DataFrame:
    return movement.premium_transactions(load_book(spark, path))


def continuous_tenure(spark: SparkSession, path: str) -> DataFrame:
    return movement.continuous_tenure(load_book(spark, path))
