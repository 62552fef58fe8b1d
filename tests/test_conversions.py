"""Typed companions and templates read from CSV, on rows built here."""

import os
import tempfile
from decimal import Decimal

from ratebook.functions import conversions
from ratebook.plans import situations
from ratebook.sources.external import read_template_csv
from ratebook.sources.tables import load_book


def test_companions_keep_codes_as_text(spark):
    df = spark.createDataFrame([("500", "TRUE", "2"), ("100/300", "Y", "P"), (" 1F", None, "3")], "lim string, f string, r string")
    out = conversions.with_companions(df, numeric=["lim", "absent"], boolean=["f"]).withColumn(
        "r_num", conversions.rate_level_number("r")
    )
    rows = [tuple(r) for r in out.select("lim", "lim_num", "f_flag", "r_num").collect()]
    assert rows == [("500", Decimal("500.000000"), True, 2), ("100/300", None, None, None), (" 1F", None, None, 3)]


def test_numeric_columns_cast_only_when_every_cell_parses(spark):
    df = spark.createDataFrame([("1.5", "500", None), ("2", "100/300", "7")], "a string, b string, c string")
    out = conversions.numeric_columns(df, ["a", "b", "c", "absent"])
    types = dict(out.dtypes)
    assert types["a"].startswith("decimal") and types["b"] == "string" and types["c"].startswith("decimal")


def test_premium_layout_from_a_csv_template(spark, sf001):
    work = tempfile.mkdtemp(prefix="ratebook-template-")
    path = os.path.join(work, "premium.csv")
    with open(path, "w") as f:
        f.write("2,pol_symbol\n1,POL_NUM\n3,BI_System_Prem\n4,Not_A_Column\n")
    template = read_template_csv(spark, path, "premium_template")
    names = [r.name for r in template.orderBy("position").collect()]
    out = situations.premium_table(load_book(spark, sf001), template=names)
    assert out.columns == ["POL_NUM", "pol_symbol", "BI_System_Prem"]
