"""Declared schemas of the book's tables and a lazy loader over a folder of Parquet files.

Every table is read with its declared schema so that a changed upstream type fails loudly
(``check_schema``) instead of silently changing a rule's result.  Column pruning and
filter pushdown are left to Catalyst: callers select and filter on bare columns and the
Parquet scan only reads what the plan needs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Declared schemas, as DDL strings, one per input table.
SCHEMA_DDL: dict[str, str] = {
    "policy_hist": (
        "pol_sql_key string, data_source_cc string, hist_beg_eff_ts timestamp_ntz, "
        "hist_end_eff_ts timestamp_ntz, policy_number string, risk_state string, "
        "policy_status string, und_code5 string, sales_code string, group_rate_level string, "
        "residence_type string, prior_bi_limit string, edoc_disc string, ars_bill_class string, "
        "new_pol_disc_level string, policy_eff_date date, policy_exp_date date, "
        "first_policy_date date, loyalty_date date, prior_carr_eff_date date, "
        "z_first_quote_date timestamp_ntz, nbr_of_drivers int, nbr_vehicles int, "
        "loyalty_years int, full_credit_score int, min_years_lic int, max_age int, "
        "nbr_maj_hh_npd int, early_shopping_days int, no_of_latepymnts int, "
        "no_of_non_paycanc int, lapse_days int, exp_cap_prm_amt decimal(12,2), "
        "rnl_ucp_prm_amt decimal(12,2), rnl_cap_factor decimal(18,6), exp_cap_factor decimal(18,6)"
    ),
    "vehicle_hist": (
        "pol_sql_key string, data_source_cc string, hist_beg_eff_ts timestamp_ntz, "
        "hist_end_eff_ts timestamp_ntz, policy_number string, unit string, vehicle_type string, "
        "model_year string, garage_zipcode string, zone string, first_vehicle string, "
        "symbol string, cph_pyd_sym string, cll_pyd_sym string, bi_pd_lia_sym string, "
        "pip_med_pmt_sym string, gold_star_rate_level string, persistency string, "
        "cubic_centimeters string, use_code string, annual_miles string, veh_hist_score string, "
        "prior_ins string, auto_home_discount string, pa_tort_ind string, pkg_disc_ind string, "
        "passive_restraint string, antilock_brake_ind string, antitheft_device string, "
        "loan_lease_gw string, exc_veh_ind string, mature_drv_dsc_ind string, "
        "good_drvr_disc_ind string, multicar_disc_flag string, drv_asgn_primary_gw string, "
        "drv_asgn_secondary_gw string, driver_assigned string, safe_drv_yrs int, "
        "cost_new decimal(12,2), stated_amount decimal(12,2)"
    ),
    "coverage_hist": (
        "pol_sql_key string, data_source_cc string, hist_beg_eff_ts timestamp_ntz, "
        "hist_end_eff_ts timestamp_ntz, policy_number string, unit string, coverage_cd string, "
        "coverage_limit string, stacking_ind string, cov_option string, pip_med_option string, "
        "nj_ext_med_limit string, cov_premium_amt decimal(12,2)"
    ),
    "driver_hist": (
        "pol_sql_key string, data_source_cc string, hist_beg_eff_ts timestamp_ntz, "
        "hist_end_eff_ts timestamp_ntz, driver_id bigint, birth_date date, license_date date, "
        "most_rec_maj_vio_dt date, driver_age decimal(5,1), licensed_exper int, drv_rec_pts int, "
        "chg_acc_bfr_forgv int, nbr_maj_vio int, nbr_min_vio int, sex string, "
        "marital_status string, safe_year_level_gw string, driver_usage string, "
        "excluded_ind string, at_school string, good_student_disc string, drv_trn_disc string, "
        "sr_22 string, coll_grad_disc string, defnsv_drv_disc_gw string, "
        "mature_drv_disc_gw string, good_driver_ind string"
    ),
    "limit_conversion": "st_abb string, gw_cov_peril string, gw_hdb_value string, gw_rater_value string",
    "control_lists": "list_name string, st_abb string, position int, name string",
    "rate_filings": "st_abb string, filing_id string, effective_date date, filed_change decimal(7,4)",
    "vehicle_factors": (
        "eval_date date, policy_eff_date date, policy_exp_date date, st_abb string, "
        "policy_pointer string, vehicle_type string, policy_number string, policy_symbol string, "
        "unit string, cov_gw string, baserates_factor decimal(18,6), baseratemisc decimal(18,6), "
        "baseratesinsuredamount_factor decimal(18,6), cmbnd_type_factor decimal(18,6), "
        "zone_factor decimal(18,6), ilf_factor decimal(18,6), cmbnd_dctbl_factor decimal(18,6), "
        "cmbnd_modelyear_factor decimal(18,6), vehage_factor decimal(18,6), "
        "vehuse_factor decimal(18,6), mileage_factor decimal(18,6), cmbnd_lpmp_factor decimal(18,6), "
        "tgrf_factor decimal(18,6), loanlease_factor decimal(18,6), "
        "passiverestraint_factor decimal(18,6), abs_factor decimal(18,6), "
        "antitheft_factor decimal(18,6), maturedefensive_factor decimal(18,6), "
        "driver_composite_factor decimal(18,6), hhc_factor_capped decimal(18,6), "
        "cmbnd_goldstar_factor decimal(18,6), group_system_factor decimal(18,6), "
        "multicar_factor decimal(18,6), package_factor decimal(18,6), "
        "persistency_factor decimal(18,6), autohomediscount_factor decimal(18,6), "
        "newpolicy_factor decimal(18,6), loyalty_factor decimal(18,6), "
        "gopaperless_factor decimal(18,6), pymtplan_factor decimal(18,6), "
        "rtng_rnl_cap_factor decimal(18,6), current_rate decimal(18,6), gv_factor decimal(18,6), "
        "minlic_factor decimal(18,6), maxage_factor decimal(18,6), "
        "residence_system_factor decimal(18,6), num_drv_veh_factor decimal(18,6), "
        "hhc_factor decimal(18,6), hhc_min_max1_factor decimal(18,6), "
        "hhc_min_max_factor decimal(18,6)"
    ),
    "driver_factors": (
        "client_id bigint, policy_number string, coverage string, rtng_excluded_ind string, "
        "drvchar_factor decimal(18,6), gsd_dtd_factor decimal(18,6), "
        "drvrecord_factor decimal(18,6), sr_22_factor decimal(18,6), cgr_factor decimal(18,6), "
        "maturedefensive_factor decimal(18,6), sdd_factor decimal(18,6), "
        "drvuse_factor decimal(18,6), drvr_factor decimal(18,6)"
    ),
    "review_list": "case_no bigint, veh_type string, policy_symbol bigint, unit bigint, policy_number bigint",
    "rater_factors": "case_no bigint, coverage string, factor string, value string",
    "rater_premiums": (
        "st_abb string, pol_sql_key string, unit string, coverage_cd string, eval_date date, "
        "current_prem decimal(12,2), proposed_prem decimal(12,2)"
    ),
    "policy_jobs": "job_nbr bigint, policy_number string, job_type_cd string, tran_proc_ts timestamp_ntz",
    "vehicle_base_rates": "pol_sql_key string, unit string, hist_beg_eff_ts timestamp_ntz, base_rate_mod string",
}

HISTORY_TABLES = ("policy_hist", "vehicle_hist", "coverage_hist", "driver_hist")

_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _type(name: str) -> DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct_from_ddl(ddl: str) -> StructType:
    """A StructType from ``name type, ...`` text (flat schemas of simple types only)."""
    fields = []
    for item in ddl.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(StructField(name, _type(type_name.strip()), True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: struct_from_ddl(ddl) for name, ddl in SCHEMA_DDL.items()}


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types differ from its declaration."""


def _fields(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged if its column names and types equal the declaration."""
    want = _fields(SCHEMAS[name])
    got = _fields(df.schema)
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(
            f"table {name!r} does not match its declared schema; "
            f"expected but absent: {missing}; present but undeclared: {extra}"
        )
    return df


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str, *, check: bool = True) -> DataFrame:
    """Read one table of the book from ``path``.

    The file's own schema is compared with the declaration first (``check``); the scan then
    uses the declared schema, so the plan never depends on inference.
    """
    location = table_path(path, name)
    if check:
        check_schema(spark.read.parquet(location), name)
    return spark.read.schema(SCHEMAS[name]).parquet(location)


@dataclass
class Book:
    """The book's tables, loaded lazily from one folder.

    Attribute access (``book.policy_hist``) returns a DataFrame; nothing is read until an
    action runs, and every query only scans the columns it uses.
    """

    spark: SparkSession
    path: str
    check: bool = True
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name, check=self.check)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Book":
        """A book whose ``name`` table is ``df`` (other tables as in this book)."""
        other = Book(self.spark, self.path, self.check)
        other._cache.update(self._cache)
        other._cache[name] = df
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_book(spark: SparkSession, path: str, *, check: bool = False) -> Book:
    """The book's tables in ``path``, read with their declared schemas.

    With ``check`` each table's stored schema is compared with its declaration when it is
    first used; jobs check all of their inputs up front instead (``validate_inputs``).
    Without it a stored type that differs from the declaration fails at the scan."""
    return Book(spark, path, check)
