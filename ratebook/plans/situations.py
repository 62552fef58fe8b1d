"""The Situations and Premium layouts.

Situations puts, per policy term, the n-th in-force vehicle beside the n-th rated driver,
so a rater can read one row per vehicle or driver slot.  Vehicles are numbered by unit,
drivers by id descending.  Numbering uses ``number_within``, which spreads a fleet policy
with many vehicles over several tasks instead of one; the two sides then meet in a full
outer join on (policy term, ordinal), where every key is unique.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook import DEFAULT_EVAL_DATE
from ratebook.functions import dates, keys, rules
from ratebook.functions.conversions import rate_level_number, with_companions
from ratebook.functions.limits import COVERAGE_CODES, LIMIT_LABELS
from ratebook.operators.layout import conform_to_template, order_present_columns
from ratebook.operators.ordinal import number_and_count
from ratebook.operators.temporal import as_date
from ratebook.plans import codes, inforce
from ratebook.sources.tables import Book

def vehicle_order() -> list[Column]:
    """Vehicles by unit ascending, ties broken on their bounds."""
    return [F.col(c).asc_nulls_first() for c in ("unit", "veh_beg_ts", "veh_end_ts", "pol_beg_ts")]


def driver_order() -> list[Column]:
    """Drivers by id descending, ties broken on their bounds."""
    return [F.col("driver_id").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("drv_beg_ts", "drv_end_ts", "pol_beg_ts")
    ]


def align_by_ordinal(vehicles: DataFrame, drivers: DataFrame, key: str = "pol_sql_key") -> DataFrame:
    """Full outer join of the numbered vehicle and driver rows on (key, ordinal).

    Both sides carry ``policy_id``, ``risk_state`` and their own ``pol_beg_ts``; every other
    column must be distinct between them.  ``policy_id`` and ``risk_state`` are taken from
    whichever side is present, and ``vehicle_count`` and ``driver_count`` (0 for a missing
    side) are put on every row.  Rows per key = max(vehicles, drivers).
    """
    shared = ["policy_id", "risk_state"]
    vn, v_counts = number_and_count(vehicles, [key], vehicle_order(), "ordinal", "_nv", leading="unit")
    dn, d_counts = number_and_count(drivers, [key], driver_order(), "ordinal", "_nd", leading="driver_id", descending=True)
    vn = vn.drop("pol_beg_ts", "_nv")
    dn = dn.drop("pol_beg_ts", "_nd")
    for c in shared:
        vn = vn.withColumnRenamed(c, f"_v_{c}")
        dn = dn.withColumnRenamed(c, f"_d_{c}")
    joined = vn.join(dn, [key, "ordinal"], "full")
    counts = v_counts.withColumnRenamed("_nv", "vehicle_count").join(
        d_counts.withColumnRenamed("_nd", "driver_count"), key, "full"
    )
    out = joined.join(counts, key, "left")
    for c in shared:
        out = out.withColumn(c, F.coalesce(F.col(f"_v_{c}"), F.col(f"_d_{c}"))).drop(f"_v_{c}", f"_d_{c}")
    return out.withColumns(
        {
            "vehicle_count": F.coalesce("vehicle_count", F.lit(0)),
            "driver_count": F.coalesce("driver_count", F.lit(0)),
        }
    )


def vehicle_driver_alignment(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """Per policy term, the n-th vehicle beside the n-th rated driver, with both counts."""
    v = inforce.inforce_vehicle_versions(book, states, eval_date).select(
        "pol_sql_key", "policy_id", "risk_state", "unit", "veh_beg_ts", "veh_end_ts", "pol_beg_ts"
    )
    d = inforce.rated_driver_versions(book, states, eval_date).select(
        "pol_sql_key", "policy_id", "risk_state", "driver_id", "drv_beg_ts", "drv_end_ts", "pol_beg_ts"
    )
    return align_by_ordinal(v, d).select(
        "pol_sql_key", "ordinal", "policy_id", "risk_state", "unit", "driver_id",
        "vehicle_count", "driver_count",
    )


POLICY_COLUMNS = [
    "nbr_of_drivers", "nbr_vehicles", "first_policy_date", "loyalty_date", "prior_carr_eff_date",
    "loyalty_years", "full_credit_score", "sales_code", "group_rate_level", "residence_type",
    "prior_bi_limit", "edoc_disc", "ars_bill_class", "min_years_lic", "max_age",
    "new_pol_disc_level", "rnl_cap_factor", "nbr_maj_hh_npd", "exp_cap_prm_amt",
    "rnl_ucp_prm_amt", "exp_cap_factor", "policy_status", "und_code5", "z_first_quote_date",
    "early_shopping_days", "no_of_latepymnts", "no_of_non_paycanc", "lapse_days",
]
VEHICLE_COLUMNS = [
    "vehicle_type", "first_vehicle", "pa_tort_ind", "symbol", "cph_pyd_sym", "cll_pyd_sym",
    "bi_pd_lia_sym", "pip_med_pmt_sym", "cost_new", "stated_amount", "cubic_centimeters",
    "model_year", "garage_zipcode", "zone", "use_code", "annual_miles", "pkg_disc_ind",
    "passive_restraint", "antilock_brake_ind", "antitheft_device", "loan_lease_gw",
    "veh_hist_score", "prior_ins", "persistency", "gold_star_rate_level", "auto_home_discount",
    "exc_veh_ind", "mature_drv_dsc_ind", "good_drvr_disc_ind", "multicar_disc_flag",
    "drv_asgn_primary_gw", "drv_asgn_secondary_gw", "safe_drv_yrs", "driver_assigned",
]


def inforce_vehicles(
    book: Book,
    states: Sequence[str] | None = None,
    eval_date=DEFAULT_EVAL_DATE,
    *,
    limits: DataFrame | None = None,
) -> DataFrame:
    """The Situations vehicle section: one row per in-force vehicle version with its policy
    and vehicle rating inputs recoded for the rater.

    ``limits`` may pass one row per (``pol_sql_key``, ``unit``) with the vehicle's
    ``current_bi``; its other columns are put behind the section's own."""
    pairs = inforce.vehicle_pairs(
        book, states, eval_date, policy_columns=POLICY_COLUMNS, vehicle_columns=VEHICLE_COLUMNS
    )
    if limits is None:
        limits = inforce.vehicle_limits(book, states, eval_date).select(
            "pol_sql_key", "unit", F.col("BI_Limit").alias("current_bi")
        )
    pairs = pairs.join(limits, ["pol_sql_key", "unit"], "left")
    prior_code = rules.prior_bi_code("prior_bi_limit")
    return pairs.select(
        as_date(eval_date).alias("eval_date"),
        "risk_state",
        F.col("vehicle_type").alias("veh_type"),
        keys.policy_id("pol_sql_key").alias("policy_id"),
        keys.policy_symbol("policy_number").alias("policy_symbol"),
        "unit",
        F.col("nbr_of_drivers").alias("total_drivers"),
        F.col("nbr_vehicles").alias("total_vehicles"),
        "policy_eff_date",
        "policy_exp_date",
        F.col("first_policy_date").alias("auto_org_date"),
        "loyalty_date",
        F.col("prior_carr_eff_date").alias("prior_carrier_org_date"),
        rules.flag_default_true("prior_ins").alias("prior_insurance"),
        "loyalty_years",
        "persistency",
        rules.rate_level("gold_star_rate_level").alias("rate_level"),
        F.col("full_credit_score").alias("insurance_score"),
        rules.group_discount("sales_code", "group_rate_level").alias("group_discount"),
        keys.int_or_zero("sales_code").alias("sales_code"),
        F.trim("auto_home_discount").alias("auto_home_discount"),
        "residence_type",
        prior_code.alias("prior_bi_code"),
        "current_bi",
        rules.prior_bi_backfill(prior_code, "current_bi").alias("prior_bi_limit"),
        rules.flag_default_true("edoc_disc").alias("paperless_discount"),
        rules.payment_type("ars_bill_class").alias("payment_type"),
        F.col("min_years_lic").alias("min_years_licensed"),
        "max_age",
        F.col("new_pol_disc_level").alias("new_policy_type"),
        F.col("rnl_cap_factor").alias("capping_factor"),
        rules.vehicle_index("risk_state", "first_vehicle").alias("vehicle_index"),
        "vehicle_type",
        rules.state_option_flag("risk_state", "PA", "pa_tort_ind").alias("pa_tort"),
        rules.state_option_flag("risk_state", "NJ", "pa_tort_ind").alias("nj_lawsuit"),
        F.trim("symbol").alias("symbol"),
        rules.symbol_fallback("cph_pyd_sym", "symbol").alias("cmp_symbol"),
        rules.symbol_fallback("cll_pyd_sym", "symbol").alias("col_symbol"),
        F.trim("bi_pd_lia_sym").alias("bipd_lpmp_symbol"),
        F.trim("pip_med_pmt_sym").alias("pipmed_lpmp_symbol"),
        "cost_new",
        rules.amount_of_insurance("vehicle_type", "stated_amount", "cost_new").alias("amount_of_insurance"),
        "cubic_centimeters",
        "model_year",
        keys.zip5("garage_zipcode").alias("zip5"),
        "zone",
        F.col("use_code").alias("commute_mileage"),
        "annual_miles",
        rules.code_or_false("pkg_disc_ind", "N").alias("package_discount"),
        rules.code_or_false("passive_restraint", "N", trim=True).alias("passive_restraint"),
        rules.flag_default_false("antilock_brake_ind", "Y", "2").alias("anti_lock"),
        rules.code_or_false("antitheft_device", "", "N").alias("anti_theft"),
        rules.flag_default_false("loan_lease_gw").alias("loan_lease"),
        F.col("veh_hist_score").alias("vehicle_history"),
        rules.assigned_driver_age("vehicle_type").alias("assigned_driver_age"),
        rules.mature_defensive_indicator("vehicle_type").alias("mature_defensive_ind"),
        "nbr_maj_hh_npd",
        "exp_cap_prm_amt",
        "rnl_ucp_prm_amt",
        "exp_cap_factor",
        "pol_beg_ts",
        "pol_end_ts",
        "veh_beg_ts",
        "veh_end_ts",
        "pol_sql_key",
        F.col("policy_number").alias("pre_split_pol_num"),
        "policy_status",
        "und_code5",
        "exc_veh_ind",
        "gold_star_rate_level",
        "mature_drv_dsc_ind",
        "good_drvr_disc_ind",
        "multicar_disc_flag",
        "drv_asgn_primary_gw",
        "drv_asgn_secondary_gw",
        "safe_drv_yrs",
        "driver_assigned",
        F.to_date("z_first_quote_date").alias("quote_date"),
        "early_shopping_days",
        F.col("no_of_latepymnts").alias("number_of_late_payments"),
        F.col("no_of_non_paycanc").alias("number_of_cancellations"),
        "lapse_days",
        "first_vehicle",
        *[F.col(f"`{c}`") for c in limits.columns if c not in ("pol_sql_key", "unit", "current_bi")],
    )


DRIVER_COLUMNS = [
    "birth_date", "license_date", "most_rec_maj_vio_dt", "driver_age", "licensed_exper",
    "drv_rec_pts", "chg_acc_bfr_forgv", "nbr_maj_vio", "nbr_min_vio", "sex", "marital_status",
    "safe_year_level_gw", "driver_usage", "at_school", "good_student_disc", "drv_trn_disc",
    "sr_22", "coll_grad_disc", "defnsv_drv_disc_gw", "mature_drv_disc_gw", "good_driver_ind",
]


def inforce_drivers(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """The Situations driver section: one row per rated driver in force with its policy
    version and recoded driver rating inputs."""
    pairs = inforce.driver_pairs(
        book, states, eval_date, policy_columns=["first_policy_date"], driver_columns=DRIVER_COLUMNS
    )
    return pairs.select(
        as_date(eval_date).alias("eval_date"),
        keys.policy_id("pol_sql_key").alias("policy_id"),
        "risk_state",
        "policy_eff_date",
        "policy_exp_date",
        "driver_id",
        F.col("first_policy_date").alias("rating_first_policy_date"),
        dates.half_years("birth_date", "policy_eff_date").alias("calc_age"),
        F.col("driver_age").alias("age"),
        dates.half_years("license_date", "policy_eff_date").alias("years_licensed"),
        "licensed_exper",
        *codes.driver_code_columns()[:2],
        *codes.driver_code_columns()[2:5],
        F.col("drv_rec_pts").alias("surcharge_points"),
        F.col("chg_acc_bfr_forgv").alias("chargeable_accidents"),
        F.col("nbr_maj_vio").alias("major_violations"),
        F.col("nbr_min_vio").alias("minor_violations"),
        *codes.driver_code_columns()[5:],
        F.col("safe_year_level_gw").alias("safe_year_level"),
        "driver_usage",
        F.col("good_driver_ind").alias("good_driver"),
        F.col("birth_date").alias("driver_dob"),
        F.col("most_rec_maj_vio_dt").alias("last_citation_date"),
        F.col("license_date").alias("driver_licensed_date"),
        "pol_beg_ts",
        "pol_end_ts",
        "drv_beg_ts",
        "drv_end_ts",
        "pol_sql_key",
        F.col("policy_number").alias("pre_split_pol_num"),
    )


# Situations labels of the vehicle, limit and driver fields, as the rater names them.  Any other
# label that spells a field's name ("Annual Miles", "LAPSE_DAYS") is found by that name.
VEHICLE_LABELS = {
    "POL_NUM": "policy_id", "Pol_Symbol": "policy_symbol", "Ordinal": "ordinal",
    "Vehicle Count": "vehicle_count", "Driver Count": "driver_count", "ST_ABB": "risk_state",
    "EVAL_DATE": "eval_date", "Policy Effective Date": "policy_eff_date",
    "Policy Expiration Date": "policy_exp_date", "Vehicle #": "unit",
    "Vehicle Type": "vehicle_type", "Model Year": "model_year", "Zip Code": "zip5", "ZIP Code": "zip5",
    "Zone": "zone", "Vehicle Index": "vehicle_index", "Symbol": "symbol",
    "CMP Symbol": "cmp_symbol", "COL Symbol": "col_symbol",
    "Amount of Insurance": "amount_of_insurance", "Rate Level": "rate_level",
    "Group Discount": "group_discount", "Prior BI Limit": "prior_bi_limit",
    "Payment Type": "payment_type", "Paperless Discount": "paperless_discount",
    "Prior Insurance": "prior_insurance", "Package Discount Type": "package_discount",
    "Passive Restraint Discount": "passive_restraint", "Anti-lock Brake Discount": "anti_lock",
    "Anti-theft Discount": "anti_theft", "Loan/Lease": "loan_lease",
    "Assigned Driver Age": "assigned_driver_age",
    "Mature/Defensive Indicator": "mature_defensive_ind", "PA Tort": "pa_tort",
    "NJ Lawsuit": "nj_lawsuit",
    # The same fields, as the in-force extracts name them.
    "POLICY_NUMBER": "policy_id", "Persistency in months": "persistency",
    "Group Discount Code": "group_discount", "Go PaperLess Discount": "paperless_discount",
    "Preferred Payment Type": "payment_type", "Capping Factors": "capping_factor",
    "Tort included": "pa_tort", "Limitation on Lawsuit Option": "nj_lawsuit", "SYM": "symbol",
    "SYM CMP": "cmp_symbol", "SYM COL": "col_symbol", "BIPD LPMP SYM": "bipd_lpmp_symbol",
    "PIPMED LPMP SYM": "pipmed_lpmp_symbol", "High Value (Original Cost)": "cost_new",
    "MC Engine Size (in cc)": "cubic_centimeters", "Annual Mileage": "annual_miles",
    "MC Assigned Driver Age": "assigned_driver_age",
    "MC/MH Mature/Defensive Driver Indicator": "mature_defensive_ind",
    "pol_beg": "pol_beg_ts", "pol_end": "pol_end_ts", "HIST_BEG_EFF_TS": "veh_beg_ts",
    "HIST_END_EFF_TS": "veh_end_ts",
}
OPTION_LABELS = {
    "Stack/Option 1": "option_1", "Stack/Option 2": "option_2", "CMP Full Glass": "full_glass",
    "PIP Deductible": "pip_deductible", "Combined Medical": "combined_medical",
    "Extraordinary Medical": "extraordinary_medical",
}
DRIVER_LABELS = {
    "CLIENT_ID": "driver_id", "calc_Age": "calc_age", "Age": "age",
    "Years Licensed": "years_licensed", "Gender": "gender", "Marital Status": "marital_status",
    "Away At School": "away_at_school", "Good Student": "good_student",
    "Driver Training": "driver_training", "Surcharge Points": "surcharge_points",
    "Major Violations in the past 3 years": "major_violations",
    "Minor Violations": "minor_violations", "SR-22": "sr_22",
    "College Graduate": "college_graduate", "Mature/Defensive": "mature_defensive",
    "Safe Year Level": "safe_year_level", "Driver Usage": "driver_usage",
    "Driver DOB": "driver_dob",
    "RTNG_FIRST_POLICY_DATE": "rating_first_policy_date",
    "Chargeable plus waived accidents in the past 3 years": "chargeable_accidents",
    "Good Driver (For future Use)": "good_driver", "LastCitationDate": "last_citation_date",
}
SPLIT_LIMITS = {"UMB": "um", "UIM": "uim", "CMP": "cmp", "PIP": "pip", "MP": "mp"}
# Fields of a vehicle or driver slot itself, present whichever side the slot has.
SLOT_FIELDS = ["policy_id", "risk_state", "ordinal", "vehicle_count", "driver_count", "pol_sql_key"]
# Labels whose text cells a rater reads as numbers or as true and false.
NUMERIC_LABELS = [
    "Vehicle Index", "Persistency in months", "Work Loss", "Symbol", "CMP Symbol", "COL Symbol",
    "SYM", "SYM CMP", "SYM COL", "BIPD LPMP SYM", "PIPMED LPMP SYM", "MC Engine Size (in cc)",
    "Model Year", "Annual Mileage", "Assigned Driver Age", "MC Assigned Driver Age",
    *[LIMIT_LABELS[c] for c in ("PD", "MP", "UMP", "CMP", "COL", "PIP", "ADB", "FUN")],
]
FLAG_LABELS = [
    "Prior Insurance", "Paperless Discount", "Go PaperLess Discount", "PA Tort", "Tort included",
    "Stack/Option 1", "Stack/Option 2", "Passive Restraint Discount", "Anti-lock Brake Discount",
    "Package Discount Type", "Anti-theft Discount", "Loan/Lease", "Mature/Defensive Indicator",
    "MC/MH Mature/Defensive Driver Indicator", "Away At School", "Good Student", "CMP Full Glass",
    "Driver Training", "SR-22", "College Graduate", "Mature/Defensive", "Work Loss",
]


def field_name(label: str) -> str:
    """The field that a label spells: ``Auto/Home Discount`` is ``auto_home_discount``."""
    return re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")


def template_names(book: Book, list_name: str) -> list[str]:
    """An ordered column template from the control lists (a small, fixed table)."""
    rows = (
        book.control_lists.filter(F.col("list_name") == list_name)
        .select("position", "name")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [r["name"] for r in rows]


def limit_fields(limits: DataFrame) -> DataFrame:
    """Per (policy term, unit): the current BI limit, and every limit and option by its label.

    Limits that a state packs with options are split; ``<label>_org`` holds them as they were."""
    options = codes.state_option_columns()
    labelled = {}
    for code in COVERAGE_CODES:
        src = SPLIT_LIMITS.get(code)
        labelled[LIMIT_LABELS[code]] = options[src] if src else F.col(f"{code}_Limit")
        if src:
            labelled[f"{LIMIT_LABELS[code]}_org"] = F.col(f"{code}_Limit")
    labelled["Work Loss"] = F.when(
        (F.col("risk_state") == "MN") & F.col("PIP_Limit").isNotNull(), options["work_loss"]
    ).otherwise(F.col("ILB_Limit"))
    labelled |= {label: options[src] for label, src in OPTION_LABELS.items()}
    return limits.select(
        "pol_sql_key", "unit", F.col("BI_Limit").alias("current_bi"),
        *[c.alias(f"limit {label}") for label, c in labelled.items()],
    )


def rating_situations(
    book: Book,
    states: Sequence[str] | None = None,
    eval_date=DEFAULT_EVAL_DATE,
    template: Sequence[str] | None = None,
    *,
    typed: bool = False,
) -> DataFrame:
    """The Situations table: in-force vehicles with their limits and state option splits,
    beside the rated drivers, one row per vehicle or driver slot of a policy term, in the
    situation template's column order.

    A template may name any field of the vehicle and driver sections, by its label or its name
    (a name that both have is the vehicle's); other names give blank columns.  ``typed`` adds
    ``<label>_num`` and ``<label>_flag`` columns for text cells that hold numbers or flags."""
    names = list(template) if template is not None else template_names(book, "situation_template")
    vehicles = inforce_vehicles(
        book, states, eval_date, limits=limit_fields(inforce.vehicle_limits(book, states, eval_date))
    )
    drivers = inforce_drivers(book, states, eval_date)
    v_used, d_used, labelled = {}, {}, {}
    for label in names:
        v_field = VEHICLE_LABELS.get(label, field_name(label))
        if label not in VEHICLE_LABELS and f"limit {label}" in vehicles.columns:
            v_field = f"limit {label}"
        if label in DRIVER_LABELS:
            d_used[f"driver {label}"] = F.col(DRIVER_LABELS[label])
            labelled[label] = f"driver {label}"
        elif v_field in SLOT_FIELDS:
            labelled[label] = v_field
        elif v_field in vehicles.columns:
            v_used[f"vehicle {label}"] = F.col(f"`{v_field}`")
            labelled[label] = f"vehicle {label}"
        elif v_field in drivers.columns:
            d_used[f"driver {label}"] = F.col(v_field)
            labelled[label] = f"driver {label}"
    aligned = align_by_ordinal(
        vehicles.select(
            "pol_sql_key", "policy_id", "risk_state", "unit", "veh_beg_ts", "veh_end_ts", "pol_beg_ts",
            *[c.alias(name) for name, c in v_used.items()],
        ),
        drivers.select(
            "pol_sql_key", "policy_id", "risk_state", "driver_id", "drv_beg_ts", "drv_end_ts", "pol_beg_ts",
            *[c.alias(name) for name, c in d_used.items()],
        ),
    )
    wide = aligned.select(*[F.col(f"`{src}`").alias(label) for label, src in labelled.items()])
    out = conform_to_template(wide, names)
    if not typed:
        return out
    out = with_companions(out, NUMERIC_LABELS, FLAG_LABELS)
    return out.withColumn("Rate Level_num", rate_level_number("Rate Level")) if "Rate Level" in names else out


def premium_table(
    book: Book,
    states: Sequence[str] | None = None,
    eval_date=DEFAULT_EVAL_DATE,
    template: Sequence[str] | None = None,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The Premium table: one row per in-force coverage row, with the premium template's
    columns that exist (matched ignoring case) in template order.  ``keep`` adds columns of
    the in-force coverage table at the front, for partitioned writes."""
    cov = inforce.inforce_coverages(book, states, eval_date)
    names = list(template) if template is not None else template_names(book, "premium_template")
    return order_present_columns(cov, [*keep, *names])


def premium_template_unmatched(book: Book, template: Sequence[str] | None = None) -> DataFrame:
    """Premium template names that match no in-force coverage column (ignoring case)."""
    columns = [
        "pol_num", "pol_symbol", "unit",
        *[f"{c}_Limit" for c in COVERAGE_CODES], *[f"{c}_System_Prem" for c in COVERAGE_CODES],
        "pol_beg_ts", "pol_end_ts", "cov_beg_ts", "cov_end_ts", "risk_state",
        "pre_split_pol_num", "pol_sql_key",
    ]
    known = F.array(*[F.lit(c.lower()) for c in columns])
    t = book.control_lists.filter(F.col("list_name") == "premium_template")
    return t.filter(~F.array_contains(known, F.lower("name"))).select("position", "name")


def stored_vs_counted(
    book: Book, states: Sequence[str] | None = None, eval_date=DEFAULT_EVAL_DATE
) -> DataFrame:
    """In-force policy terms whose stored vehicle or driver counts differ from the rows
    the extract finds.  Stored counts come from the latest paired policy version."""
    cols = ["nbr_vehicles", "nbr_of_drivers"]
    v = inforce.vehicle_pairs(book, states, eval_date, policy_columns=cols).select(
        "pol_sql_key", "pol_beg_ts", *cols, F.lit(1).alias("is_v"), F.lit(0).alias("is_d")
    )
    d = inforce.driver_pairs(book, states, eval_date, policy_columns=cols).select(
        "pol_sql_key", "pol_beg_ts", *cols, F.lit(0).alias("is_v"), F.lit(1).alias("is_d")
    )
    per_key = v.unionByName(d).groupBy("pol_sql_key").agg(
        F.sum("is_v").cast("int").alias("vehicle_count"),
        F.sum("is_d").cast("int").alias("driver_count"),
        F.max(F.struct("pol_beg_ts", *cols)).alias("latest"),
    )
    out = per_key.select(
        "pol_sql_key",
        F.col("latest.nbr_vehicles").alias("nbr_vehicles"),
        "vehicle_count",
        F.col("latest.nbr_of_drivers").alias("nbr_of_drivers"),
        "driver_count",
    )
    differs = ~F.col("nbr_vehicles").eqNullSafe(F.col("vehicle_count")) | ~F.col(
        "nbr_of_drivers"
    ).eqNullSafe(F.col("driver_count"))
    return out.filter(differs)
