"""Rating rules that recode stored policy, vehicle and driver attributes for the rater.

Codes compare case-sensitively and ignore trailing blanks, the way the source database
compares padded text.  "Else" branches include NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.keys import col

# Sales codes that earn the employee group discount code.
GROUP_DISCOUNT_SALES_CODES = ["0069", "0227", "0500", "0502", "0549"]
GROUP_DISCOUNT_CODE = "EP01"

# Prior bodily-injury limit spellings and the rater's short codes for them
# (the 10/20 code is the one the rater receives today).
PRIOR_BI_LIMIT_CODES = {
    "$10,000/Person-$20,000/Accident": "1010/20",
    "$15,000/Person-$30,000/Accident": "15/30",
    "$20,000/Person-$40,000/Accident": "20/40",
    "$25,000/Person-$50,000/Accident": "25/50",
    "$30,000/Person-$60,000/Accident": "30/60",
    "$50,000/Person-$100,000/Accident": "50/100",
    "$100,000/Person-$300,000/Accident": "100/300",
    "$250,000/Person-$500,000/Accident": "250/500",
    "$300,000/Person-$500,000/Accident": "300/500",
    "$500,000/Person-$500,000/Accident": "500/500",
    "$500,000/Person-$1,000,000/Accident": "500/1M",
    "$1,000,000/Person-$1,000,000/Accident": "1M/1M",
    "25000/50000": "25/50",
    "50000/100000": "50/100",
    "100000/300000": "100/300",
    "250000/500000": "250/500",
}
UNKNOWN = "Unknown"

# Marital status codes rated as single; widowed is single outside these states.
SINGLE_MARITAL_CODES = ["D", "P_CC", "S"]
WIDOWED_MARRIED_STATES = ["PA", "MN", "CA", "DE", "MD"]

# States that carry a vehicle index.
VEHICLE_INDEX_STATES = ["CO", "KS", "NJ"]

# States and base-rate modifiers of the earlier, modifier-based vehicle index.
BASE_RATE_INDEX_STATES = ["CO", "KY", "OK", "RI", "KS", "MT", "NJ"]
FIRST_VEHICLE_MODIFIERS = ["1", "1   M", "1   S"]

# Vehicle types whose premium depends on the rated drivers.
DRIVER_RATED_TYPES = ["PP", "PU", "VN", "CL", "NN", "DB"]


def code(c: Column | str) -> Column:
    """A code as the database compares it: trailing blanks do not count."""
    return F.rtrim(col(c))


def is_code(c: Column | str, *values: str) -> Column:
    """``c`` equals one of ``values``, ignoring trailing blanks; NULL gives NULL."""
    return code(c).isin(list(values))


def flag_default_false(c: Column | str, *true_codes: str) -> Column:
    """True for the given codes (``Y`` by default), false for anything else, NULL included."""
    codes = true_codes or ("Y",)
    return F.coalesce(is_code(c, *codes), F.lit(False))


def flag_default_true(c: Column | str, false_code: str = "N") -> Column:
    """False only for ``false_code``; anything else, NULL included, is true."""
    return ~F.coalesce(is_code(c, false_code), F.lit(False))


def code_or_false(c: Column | str, *false_codes: str, trim: bool = False) -> Column:
    """``'FALSE'`` for the given codes, else the code itself (optionally trimmed); NULL stays NULL."""
    value = F.trim(col(c)) if trim else col(c)
    return F.when(is_code(c, *false_codes), F.lit("FALSE")).otherwise(value)


def rate_level(gold_star: Column | str) -> Column:
    return (
        F.when(is_code(gold_star, "Platinum"), F.lit("P"))
        .when(is_code(gold_star, "Gold Star"), F.lit("2"))
        .otherwise(F.lit("3"))
    )


def group_discount(sales_code: Column | str, group_rate_level: Column | str) -> Column:
    return F.when(
        is_code(sales_code, *GROUP_DISCOUNT_SALES_CODES), F.lit(GROUP_DISCOUNT_CODE)
    ).otherwise(col(group_rate_level))


def prior_bi_code(prior_bi_limit: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Short code of a prior BI limit spelling; ``Unknown`` for anything not listed."""
    m = mapping or PRIOR_BI_LIMIT_CODES
    lookup = F.create_map(*[F.lit(x) for kv in m.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code(prior_bi_limit)), F.lit(UNKNOWN))


def prior_bi_backfill(prior_code: Column | str, current_bi: Column | str) -> Column:
    """Replace ``Unknown`` with the vehicle's current BI limit when there is one."""
    p, cur = col(prior_code), col(current_bi)
    return F.when((p == F.lit(UNKNOWN)) & cur.isNotNull(), cur).otherwise(p)


def payment_type(bill_class: Column | str) -> Column:
    """Preferred payment type from the billing class; first match wins, else ``ERROR``."""
    b = code(bill_class)
    return (
        F.when(b.startswith("SPA"), F.lit("AN"))
        .when(b.startswith("SP5"), F.lit("IN"))
        .when(b.startswith("PR"), F.lit("PAYROLL"))
        .when(b.startswith("EF") & b.endswith("0"), F.lit("EZ10"))
        .when(b.startswith("EF") & b.endswith("2"), F.lit("EZ12"))
        .otherwise(F.lit("ERROR"))
    )


def vehicle_index(state: Column | str, first_vehicle: Column | str) -> Column:
    return F.when(
        col(state).isin(VEHICLE_INDEX_STATES),
        F.when(is_code(first_vehicle, "TRUE"), F.lit("1")).otherwise(F.lit("")),
    ).otherwise(F.lit("n/a"))


def state_option_flag(state: Column | str, for_state: str, flag: Column | str) -> Column:
    """``'TRUE'``/``'FALSE'`` from a Y flag in one state; NULL flag or other states give ``''``."""
    f = col(flag)
    return F.when(
        (col(state) == F.lit(for_state)) & f.isNotNull(),
        F.when(is_code(f, "Y"), F.lit("TRUE")).otherwise(F.lit("FALSE")),
    ).otherwise(F.lit(""))


def symbol_fallback(specific: Column | str, base: Column | str) -> Column:
    """A blank physical-damage symbol takes the base symbol; both trimmed; NULL stays NULL."""
    s = col(specific)
    return F.when(F.trim(s) == "", F.trim(col(base))).otherwise(F.trim(s))


def amount_of_insurance(
    vehicle_type: Column | str, stated_amount: Column | str, cost_new: Column | str
) -> Column:
    return F.when(
        is_code(vehicle_type, "CP") & (col(stated_amount) == 0), col(cost_new)
    ).otherwise(col(stated_amount))


def assigned_driver_age(vehicle_type: Column | str) -> Column:
    """Motorcycles are rated with a driver aged 25; other types carry 0."""
    return F.when(is_code(vehicle_type, "MC"), F.lit(25)).otherwise(F.lit(0))


def mature_defensive_indicator(vehicle_type: Column | str) -> Column:
    return F.when(is_code(vehicle_type, "MC", "MH"), F.lit("FALSE")).otherwise(F.lit(""))


def rating_gender(sex: Column | str) -> Column:
    """Non-binary (``N``) is rated as ``F``; other codes pass through."""
    return F.when(is_code(sex, "N"), F.lit("F")).otherwise(col(sex))


def marital_status(status: Column | str, state: Column | str) -> Column:
    return (
        F.when(is_code(status, *SINGLE_MARITAL_CODES), F.lit("S"))
        .when(is_code(status, "W") & ~col(state).isin(WIDOWED_MARRIED_STATES), F.lit("S"))
        .otherwise(F.lit("M"))
    )


def mature_defensive(state: Column | str, defensive: Column | str, mature: Column | str) -> Column:
    """KS reads the defensive-driver flag, other states the mature-driver flag."""
    chosen = F.when(col(state) == F.lit("KS"), col(defensive)).otherwise(col(mature))
    return flag_default_false(chosen)


def driver_rated(vehicle_type: Column | str) -> Column:
    return F.coalesce(is_code(F.trim(col(vehicle_type)), *DRIVER_RATED_TYPES), F.lit(False))
