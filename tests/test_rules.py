"""Hand-worked cases for the column rules, on small rows made up for the test (including NULLs,
blanks and padded codes)."""

import datetime as dt

from ratebook.functions import dates, keys, limits, rules


def values(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_int_or_zero_and_zip5(spark):
    assert values(spark, keys.zip5("z"), [("07030-1234",), ("",), (None,)], "z string") == [7030, 0, None]
    assert values(spark, keys.int_or_zero("u"), [("003",), ("  ",), ("x1",)], "u string") == [3, 0, None]


def test_test_policy(spark):
    got = values(spark, keys.is_test_policy("p"), [("1019999001",), ("1011999900",), (None,)], "p string")
    assert got == [True, False, None]


def test_flags_on_null(spark):
    rows = [(None,), ("Y",), ("Y  ",), ("N",), ("y",)]
    assert values(spark, rules.flag_default_false("c"), rows, "c string") == [False, True, True, False, False]
    assert values(spark, rules.flag_default_true("c"), rows, "c string") == [True, True, True, False, True]
    assert values(spark, rules.code_or_false("c", "N"), rows, "c string") == [None, "Y", "Y  ", "FALSE", "y"]


def test_prior_bi_codes(spark):
    rows = [("$10,000/Person-$20,000/Accident",), ("15000/30000",), ("$500,000/Person-$1,000,000/Accident  ",), (None,)]
    assert values(spark, rules.prior_bi_code("c"), rows, "c string") == ["1010/20", "Unknown", "500/1M", "Unknown"]
    back = rules.prior_bi_backfill("p", "b")
    got = values(spark, back, [("Unknown", "50/100"), ("Unknown", None), ("25/50", "50/100")], "p string, b string")
    assert got == ["50/100", "Unknown", "25/50"]


def test_payment_type(spark):
    rows = [("SPA1",), ("SP50",), ("PR2",), ("EF10",), ("EF12",), ("EF11",), (None,)]
    assert values(spark, rules.payment_type("c"), rows, "c string") == [
        "AN", "IN", "PAYROLL", "EZ10", "EZ12", "ERROR", "ERROR"
    ]


def test_symbol_fallback(spark):
    got = values(spark, rules.symbol_fallback("s", "b"), [("   ", " 12"), (None, "12"), (" 7 ", "12")], "s string, b string")
    assert got == ["12", None, "7"]


def test_motorcycle_defaults(spark):
    rows = [("MC",), ("MH",), ("PP",)]
    assert values(spark, rules.assigned_driver_age("t"), rows, "t string") == [25, 0, 0]
    assert values(spark, rules.mature_defensive_indicator("t"), rows, "t string") == ["FALSE", "FALSE", ""]


def test_marital_status_reads_each_rows_state(spark):
    rows = [("W", "MD"), ("W", "CO"), ("D", "PA"), (None, "CO"), ("P_CC", None)]
    got = values(spark, rules.marital_status("m", "s"), rows, "m string, s string")
    assert got == ["M", "S", "S", "M", "S"]


def test_state_option_flags(spark):
    rows = [("PA", "Y"), ("PA", "N"), ("PA", None), ("NJ", "Y"), ("MD", "Y")]
    schema = "s string, f string"
    assert values(spark, rules.state_option_flag("s", "PA", "f"), rows, schema) == ["TRUE", "FALSE", "", "", ""]
    assert values(spark, rules.state_option_flag("s", "NJ", "f"), rows, schema) == ["", "", "", "TRUE", ""]


def test_limit_keys(spark):
    schema = "s string, c string, l string, st string, o string, m string, n string"
    rows = [
        ("NJ", "PIP", "250", None, "A", None, "10"),
        ("PA", "UMB", "100/300", None, None, None, None),
        ("MD", "UMB", "100/300", None, "ENH", None, None),
        ("CO", "UMB", "100/300 ", "S", "X", None, None),
    ]
    got = values(spark, limits.coverage_limit_key("s", "c", "l", "st", "o", "m", "n"), rows, schema)
    assert got == ["250_A__10", "100/300_", "100/300_ENH", "100/300 "]


def test_limit_parts(spark):
    schema = "s string, c string, v string"
    rows = [
        ("MD", "UMB", "100/300 ENH"),
        ("MD", "UMB", "100/300"),
        ("MN", "PIP", "20000 TRUE 100 FALSE"),
        ("AZ", "CMP", "500 TRUE"),
        ("PA", "MP", "177.5EM"),
        ("PA", "MP", "100EM"),
        ("PA", "MP", "5000"),
        ("CO", "BI", "25/50"),
    ]
    df = spark.createDataFrame(rows, schema)
    parts = limits.limit_parts("s", "c", "v")
    got = [r.asDict() for r in df.select(*[c.alias(n) for n, c in parts.items()]).collect()]
    assert (got[0]["limit_value"], got[0]["option_1"]) == ("100/300", "ENH")
    assert (got[1]["limit_value"], got[1]["option_1"]) == ("100/300", None)
    assert [got[2][k] for k in ("limit_value", "work_loss", "pip_deductible", "option_1")] == ["20000", "TRUE", "100", "FALSE"]
    assert (got[3]["limit_value"], got[3]["full_glass"]) == ("500", "TRUE")
    assert [got[4][k] for k in ("limit_value", "combined_medical", "extraordinary_medical")] == ["", "177500", "EMB"]
    assert [got[5][k] for k in ("limit_value", "combined_medical", "extraordinary_medical")] == ["100000", "", "EMB"]
    assert [got[6][k] for k in ("limit_value", "combined_medical", "extraordinary_medical")] == ["5000", "", ""]
    assert got[7]["limit_value"] == "25/50" and all(got[7][k] is None for k in limits.PART_FIELDS)


def test_half_years(spark):
    base = dt.date(2020, 1, 1)
    rows = [(base, base + dt.timedelta(days=d)) for d in (182, 183, 365, 366, 1461, -1)]
    got = values(spark, dates.half_years("a", "b"), rows, "a date, b date")
    assert [float(x) for x in got] == [0.0, 0.5, 0.5, 1.0, 4.0, -0.5]


def test_whole_months(spark):
    rows = [(dt.date(2023, 1, 31), dt.date(2023, 2, 28)), (dt.date(2022, 5, 15), dt.date(2023, 5, 15)), (None, dt.date(2023, 1, 1))]
    assert values(spark, dates.months_between_whole("a", "b"), rows, "a date, b date") == [0, 12, None]


def test_age_alternative(spark):
    from decimal import Decimal

    rows = [(Decimal("30.7"),), (Decimal("19.3"),), (Decimal("19.5"),), (Decimal("19.9"),), (None,)]
    got = values(spark, dates.age_alternative("a"), rows, "a decimal(5,1)")
    assert got == [Decimal("30.0"), Decimal("19.0"), Decimal("19.5"), Decimal("19.5"), None]
