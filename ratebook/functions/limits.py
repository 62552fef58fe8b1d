"""Coverage limit keys and the splitting of packed rater limit values by state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.keys import col

# The coverage codes, in the order the extract lays out their columns.
COVERAGE_CODES = [
    "BI", "PD", "MP", "UIM", "UMP", "UIMPD", "CMP", "COL", "PIP",
    "UMB", "PIPAdd", "ILB", "ADB", "TDB", "FUN", "TL", "TE", "EEE",
]

# Rater labels of the limit columns in the Situations layout.
LIMIT_LABELS = {
    "BI": "BI", "PD": "PD", "MP": "MP", "UIM": "UIM", "UMP": "UMP", "UIMPD": "UIMPD",
    "CMP": "CMP", "COL": "COL", "PIP": "PIP",
    "UMB": "UM",
    "PIPAdd": "APIP",
    "ILB": "Work Loss",
    "ADB": "Auto Death",
    "TDB": "Total Disability Benefits (TDB)",
    "FUN": "Funeral",
    "TL": "T&L",
    "TE": "Transporation Expense (TE)",
    "EEE": "Excess Electronic Equ. (EEE)",
}

# PA medical limit codes: (MP, combined medical, extraordinary medical).
PA_MEDICAL_CODES = {
    "177.5": ("", "177500", ""),
    "177.5EM": ("", "177500", "EMB"),
    "100EM": ("100000", "", "EMB"),
}

PART_FIELDS = [
    "option_1", "option_2", "full_glass", "work_loss",
    "pip_deductible", "combined_medical", "extraordinary_medical",
]


def _part(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(""))


def coverage_limit_key(
    state: Column | str,
    coverage_cd: Column | str,
    coverage_limit: Column | str,
    stacking_ind: Column | str,
    cov_option: Column | str,
    pip_med_option: Column | str,
    nj_ext_med_limit: Column | str,
) -> Column:
    """The stored-limit key under which the limit lookup lists a coverage.

    PA UIM/UMB add the stacking indicator, MD UMB the option and NJ PIP its three option
    parts, joined by ``_`` with NULL parts as ``''`` and trailing blanks removed.  Other
    coverages use the limit alone.
    """
    s, c = col(state), col(coverage_cd)

    def joined(*parts: Column | str) -> Column:
        return F.rtrim(F.concat_ws("_", *[_part(p) for p in parts]))

    return (
        F.when((s == "PA") & c.isin("UIM", "UMB"), joined(coverage_limit, stacking_ind))
        .when((s == "MD") & (c == "UMB"), joined(coverage_limit, cov_option))
        .when(
            (s == "NJ") & (c == "PIP"),
            joined(coverage_limit, cov_option, pip_med_option, nj_ext_med_limit),
        )
        .otherwise(col(coverage_limit))
    )


def token(value: Column | str, i: int) -> Column:
    """The ``i``-th (1-based) single-space-separated token; NULL when absent."""
    return F.get(F.split(col(value), " "), i - 1)


def pa_medical(value: Column | str) -> tuple[Column, Column, Column]:
    """(mp, combined_medical, extraordinary_medical) of a PA medical limit code."""
    v = col(value)
    mp = v
    cmb = F.lit("")
    emb = F.lit("")
    for code, (m, c, e) in PA_MEDICAL_CODES.items():
        hit = v == F.lit(code)
        mp = F.when(hit, F.lit(m)).otherwise(mp)
        cmb = F.when(hit, F.lit(c)).otherwise(cmb)
        emb = F.when(hit, F.lit(e)).otherwise(emb)
    return mp, cmb, emb


def limit_parts(state: Column | str, coverage: Column | str, value: Column | str) -> dict[str, Column]:
    """Split one packed rater value into the rater's fields for its state and coverage.

    Returns ``limit_value`` plus the fields in ``PART_FIELDS``; fields a rule does not set
    are NULL.  A PA medical value that is none of the known codes keeps its value with
    both medical fields ``''``.
    """
    s, c, v = col(state), col(coverage), col(value)
    um_md_pa = s.isin("MD", "PA") & (c == "UMB")
    uim_md_pa = s.isin("MD", "PA") & (c == "UIM")
    cmp_az_mn = s.isin("AZ", "MN") & (c == "CMP")
    pip_mn = (s == "MN") & (c == "PIP")
    mp_pa = (s == "PA") & (c == "MP")
    null = F.lit(None).cast("string")
    mp, cmb, emb = pa_medical(v)
    limit_value = (
        F.when(um_md_pa | uim_md_pa | cmp_az_mn | pip_mn, token(v, 1))
        .when(mp_pa, mp)
        .otherwise(v)
    )
    return {
        "limit_value": limit_value,
        "option_1": F.when(um_md_pa, token(v, 2)).when(pip_mn, token(v, 4)).otherwise(null),
        "option_2": F.when(uim_md_pa, token(v, 2)).otherwise(null),
        "full_glass": F.when(cmp_az_mn, token(v, 2)).otherwise(null),
        "work_loss": F.when(pip_mn, token(v, 2)).otherwise(null),
        "pip_deductible": F.when(pip_mn, token(v, 3)).otherwise(null),
        "combined_medical": F.when(mp_pa, cmb).otherwise(null),
        "extraordinary_medical": F.when(mp_pa, emb).otherwise(null),
    }
