-- Pasted rater values that are malformed or name an unknown case or factor.
SELECT * FROM (
  SELECT case_no, coverage, factor, value,
         CASE WHEN case_no NOT IN (SELECT case_no FROM review_list) THEN 'unknown_case'
              WHEN factor NOT IN ('BASERATES_FACTOR', 'BASERATEMISC', 'BASERATESINSUREDAMOUNT_FACTOR', 'CMBND_TYPE_FACTOR', 'ZONE_FACTOR', 'ILF_FACTOR', 'CMBND_DCTBL_FACTOR', 'CMBND_MODELYEAR_FACTOR', 'VEHAGE_FACTOR', 'VEHUSE_FACTOR', 'MILEAGE_FACTOR', 'CMBND_LPMP_FACTOR', 'TGRF_FACTOR', 'LOANLEASE_FACTOR', 'PASSIVERESTRAINT_FACTOR', 'ABS_FACTOR', 'ANTITHEFT_FACTOR', 'MATUREDEFENSIVE_FACTOR', 'DRIVER_COMPOSITE_FACTOR', 'HHC_FACTOR_CAPPED', 'CMBND_GOLDSTAR_FACTOR', 'GROUP_SYSTEM_FACTOR', 'MULTICAR_FACTOR', 'PACKAGE_FACTOR', 'PERSISTENCY_FACTOR', 'AUTOHOMEDISCOUNT_FACTOR', 'NEWPOLICY_FACTOR', 'LOYALTY_FACTOR', 'GOPAPERLESS_FACTOR', 'PYMTPLAN_FACTOR', 'INSURANCE_SCORE_FACTOR', 'RTNG_RNL_CAP_FACTOR', 'CURRENT_RATE', 'GV_FACTOR', 'MINLIC_FACTOR', 'MAXAGE_FACTOR', 'RESIDENCE_SYSTEM_FACTOR', 'NUM_DRV_VEH_FACTOR', 'HHC_FACTOR', 'HHC_MIN_MAX1_FACTOR', 'HHC_MIN_MAX_FACTOR') THEN 'unknown_factor'
              WHEN value IS NOT NULL AND trim(value) <> '' AND lower(trim(value)) <> 'n/a'
                   AND TRY_CAST(trim(value) AS DECIMAL(38,18)) IS NULL THEN 'bad_value'
         END AS issue
  FROM rater_factors
) WHERE issue IS NOT NULL
