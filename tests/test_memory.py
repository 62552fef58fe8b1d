"""Aggregations after a version join get the rows dealt over all shuffle partitions, and not the
merged partitions of the join, whose groups may not fit into the memory of one task."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ratebook import queries
from ratebook.plans import book
from ratebook.sources.tables import load_book


def test_snapshots_of_a_long_period_equal_those_of_its_parts(spark, sf001):
    months = ("2020-01", "2024-12"), ("2025-01", "2025-03")
    whole = book.inforce_monthly_snapshots(load_book(spark, sf001), months[0][0], months[1][1])
    parts = [book.inforce_monthly_snapshots(load_book(spark, sf001), *m) for m in months]
    both = parts[0].union(parts[1])
    assert whole.exceptAll(both).count() == 0 and both.exceptAll(whole).count() == 0
    assert whole.agg(F.count_distinct("eval_date")).first()[0] > 12
