-- Per review case and rated driver, one row per driver factor and one column per coverage, for cases without a repeated (driver, coverage).
WITH long AS (
WITH m AS (
  SELECT r.case_no, f.*
  FROM vehicle_factors f JOIN review_list r
    ON TRY_CAST(trim(f.policy_number) AS DECIMAL(38,0)) = r.policy_number
   AND TRY_CAST(trim(f.policy_symbol) AS DECIMAL(38,0)) = r.policy_symbol
   AND TRY_CAST(trim(f.unit) AS DECIMAL(38,0)) = r.unit
  WHERE EXISTS (SELECT 1 FROM control_lists c
                WHERE c.list_name = 'state_coverages' AND c.st_abb = f.st_abb AND c.name = f.cov_gw)
), folded AS (
  SELECT case_no, cov_gw, max(st_abb) AS st_abb,
         max(baserates_factor) AS baserates_factor,
         max(baseratemisc) AS baseratemisc,
         max(baseratesinsuredamount_factor) AS baseratesinsuredamount_factor,
         max(cmbnd_type_factor) AS cmbnd_type_factor,
         max(zone_factor) AS zone_factor,
         max(ilf_factor) AS ilf_factor,
         max(cmbnd_dctbl_factor) AS cmbnd_dctbl_factor,
         max(cmbnd_modelyear_factor) AS cmbnd_modelyear_factor,
         max(vehage_factor) AS vehage_factor,
         max(vehuse_factor) AS vehuse_factor,
         max(mileage_factor) AS mileage_factor,
         max(cmbnd_lpmp_factor) AS cmbnd_lpmp_factor,
         max(tgrf_factor) AS tgrf_factor,
         max(loanlease_factor) AS loanlease_factor,
         max(passiverestraint_factor) AS passiverestraint_factor,
         max(abs_factor) AS abs_factor,
         max(antitheft_factor) AS antitheft_factor,
         max(maturedefensive_factor) AS maturedefensive_factor,
         max(driver_composite_factor) AS driver_composite_factor,
         max(hhc_factor_capped) AS hhc_factor_capped,
         max(cmbnd_goldstar_factor) AS cmbnd_goldstar_factor,
         max(group_system_factor) AS group_system_factor,
         max(multicar_factor) AS multicar_factor,
         max(package_factor) AS package_factor,
         max(persistency_factor) AS persistency_factor,
         max(autohomediscount_factor) AS autohomediscount_factor,
         max(newpolicy_factor) AS newpolicy_factor,
         max(loyalty_factor) AS loyalty_factor,
         max(gopaperless_factor) AS gopaperless_factor,
         max(pymtplan_factor) AS pymtplan_factor,
         max(rtng_rnl_cap_factor) AS rtng_rnl_cap_factor,
         max(current_rate) AS current_rate,
         max(gv_factor) AS gv_factor,
         max(minlic_factor) AS minlic_factor,
         max(maxage_factor) AS maxage_factor,
         max(residence_system_factor) AS residence_system_factor,
         max(num_drv_veh_factor) AS num_drv_veh_factor,
         max(hhc_factor) AS hhc_factor,
         max(hhc_min_max1_factor) AS hhc_min_max1_factor,
         max(hhc_min_max_factor) AS hhc_min_max_factor
  FROM m GROUP BY case_no, cov_gw
), cells AS (
  SELECT case_no, st_abb, cov_gw AS coverage, unnest([{'position': 1, 'factor': 'BASERATES_FACTOR', 'value': CAST(baserates_factor AS DECIMAL(18,6))},
      {'position': 2, 'factor': 'BASERATEMISC', 'value': CAST(baseratemisc AS DECIMAL(18,6))},
      {'position': 3, 'factor': 'BASERATESINSUREDAMOUNT_FACTOR', 'value': CAST(baseratesinsuredamount_factor AS DECIMAL(18,6))},
      {'position': 4, 'factor': 'CMBND_TYPE_FACTOR', 'value': CAST(cmbnd_type_factor AS DECIMAL(18,6))},
      {'position': 5, 'factor': 'ZONE_FACTOR', 'value': CAST(zone_factor AS DECIMAL(18,6))},
      {'position': 6, 'factor': 'ILF_FACTOR', 'value': CAST(ilf_factor AS DECIMAL(18,6))},
      {'position': 7, 'factor': 'CMBND_DCTBL_FACTOR', 'value': CAST(cmbnd_dctbl_factor AS DECIMAL(18,6))},
      {'position': 8, 'factor': 'CMBND_MODELYEAR_FACTOR', 'value': CAST(cmbnd_modelyear_factor AS DECIMAL(18,6))},
      {'position': 9, 'factor': 'VEHAGE_FACTOR', 'value': CAST(vehage_factor AS DECIMAL(18,6))},
      {'position': 10, 'factor': 'VEHUSE_FACTOR', 'value': CAST(vehuse_factor AS DECIMAL(18,6))},
      {'position': 11, 'factor': 'MILEAGE_FACTOR', 'value': CAST(mileage_factor AS DECIMAL(18,6))},
      {'position': 12, 'factor': 'CMBND_LPMP_FACTOR', 'value': CAST(cmbnd_lpmp_factor AS DECIMAL(18,6))},
      {'position': 13, 'factor': 'TGRF_FACTOR', 'value': CAST(tgrf_factor AS DECIMAL(18,6))},
      {'position': 14, 'factor': 'LOANLEASE_FACTOR', 'value': CAST(loanlease_factor AS DECIMAL(18,6))},
      {'position': 15, 'factor': 'PASSIVERESTRAINT_FACTOR', 'value': CAST(passiverestraint_factor AS DECIMAL(18,6))},
      {'position': 16, 'factor': 'ABS_FACTOR', 'value': CAST(abs_factor AS DECIMAL(18,6))},
      {'position': 17, 'factor': 'ANTITHEFT_FACTOR', 'value': CAST(antitheft_factor AS DECIMAL(18,6))},
      {'position': 18, 'factor': 'MATUREDEFENSIVE_FACTOR', 'value': CAST(maturedefensive_factor AS DECIMAL(18,6))},
      {'position': 19, 'factor': 'DRIVER_COMPOSITE_FACTOR', 'value': CAST(driver_composite_factor AS DECIMAL(18,6))},
      {'position': 20, 'factor': 'HHC_FACTOR_CAPPED', 'value': CAST(hhc_factor_capped AS DECIMAL(18,6))},
      {'position': 21, 'factor': 'CMBND_GOLDSTAR_FACTOR', 'value': CAST(cmbnd_goldstar_factor AS DECIMAL(18,6))},
      {'position': 22, 'factor': 'GROUP_SYSTEM_FACTOR', 'value': CAST(group_system_factor AS DECIMAL(18,6))},
      {'position': 23, 'factor': 'MULTICAR_FACTOR', 'value': CAST(multicar_factor AS DECIMAL(18,6))},
      {'position': 24, 'factor': 'PACKAGE_FACTOR', 'value': CAST(package_factor AS DECIMAL(18,6))},
      {'position': 25, 'factor': 'PERSISTENCY_FACTOR', 'value': CAST(persistency_factor AS DECIMAL(18,6))},
      {'position': 26, 'factor': 'AUTOHOMEDISCOUNT_FACTOR', 'value': CAST(autohomediscount_factor AS DECIMAL(18,6))},
      {'position': 27, 'factor': 'NEWPOLICY_FACTOR', 'value': CAST(newpolicy_factor AS DECIMAL(18,6))},
      {'position': 28, 'factor': 'LOYALTY_FACTOR', 'value': CAST(loyalty_factor AS DECIMAL(18,6))},
      {'position': 29, 'factor': 'GOPAPERLESS_FACTOR', 'value': CAST(gopaperless_factor AS DECIMAL(18,6))},
      {'position': 30, 'factor': 'PYMTPLAN_FACTOR', 'value': CAST(pymtplan_factor AS DECIMAL(18,6))},
      {'position': 31, 'factor': 'INSURANCE_SCORE_FACTOR', 'value': CAST(1 AS DECIMAL(18,6))},
      {'position': 32, 'factor': 'RTNG_RNL_CAP_FACTOR', 'value': CAST(rtng_rnl_cap_factor AS DECIMAL(18,6))},
      {'position': 33, 'factor': 'CURRENT_RATE', 'value': CAST(current_rate AS DECIMAL(18,6))},
      {'position': 34, 'factor': 'GV_FACTOR', 'value': CAST(gv_factor AS DECIMAL(18,6))},
      {'position': 35, 'factor': 'MINLIC_FACTOR', 'value': CAST(minlic_factor AS DECIMAL(18,6))},
      {'position': 36, 'factor': 'MAXAGE_FACTOR', 'value': CAST(maxage_factor AS DECIMAL(18,6))},
      {'position': 37, 'factor': 'RESIDENCE_SYSTEM_FACTOR', 'value': CAST(residence_system_factor AS DECIMAL(18,6))},
      {'position': 38, 'factor': 'NUM_DRV_VEH_FACTOR', 'value': CAST(num_drv_veh_factor AS DECIMAL(18,6))},
      {'position': 39, 'factor': 'HHC_FACTOR', 'value': CAST(hhc_factor AS DECIMAL(18,6))},
      {'position': 40, 'factor': 'HHC_MIN_MAX1_FACTOR', 'value': CAST(hhc_min_max1_factor AS DECIMAL(18,6))},
      {'position': 41, 'factor': 'HHC_MIN_MAX_FACTOR', 'value': CAST(hhc_min_max_factor AS DECIMAL(18,6))}]) AS c FROM folded
)
SELECT case_no, st_abb, coverage, CAST(c.position AS INTEGER) AS position, c.factor AS factor, c.value AS value
FROM cells
), states AS (
  SELECT case_no, max(st_abb) AS st_abb FROM long GROUP BY case_no
), cases AS (
  SELECT r.case_no, r.policy_number, s.st_abb FROM review_list r JOIN states s ON s.case_no = r.case_no
  WHERE trim(r.veh_type) IN ('PP', 'PU', 'VN', 'CL', 'NN', 'DB')
), rows_ AS (
  SELECT c.case_no, f.client_id, f.coverage, CAST(l.position AS INTEGER) AS coverage_rank, f.drvchar_factor, f.gsd_dtd_factor, f.drvrecord_factor, f.sr_22_factor, f.cgr_factor, f.maturedefensive_factor, f.sdd_factor, f.drvuse_factor, f.drvr_factor
  FROM driver_factors f
  JOIN cases c ON TRY_CAST(trim(f.policy_number) AS DECIMAL(38,0)) = c.policy_number
  JOIN (SELECT DISTINCT st_abb, name, position FROM control_lists WHERE list_name = 'state_coverages') l
    ON l.st_abb = c.st_abb AND l.name = f.coverage
  WHERE f.rtng_excluded_ind = 'N'
), clean AS (
  SELECT * FROM rows_
  WHERE case_no NOT IN (SELECT case_no FROM rows_ GROUP BY case_no, client_id, coverage HAVING count(*) > 1)
), cells AS (
  SELECT case_no, client_id, coverage, unnest([{'position': 1, 'factor': 'DRVCHAR_FACTOR', 'value': drvchar_factor}, {'position': 2, 'factor': 'GSD_DTD_FACTOR', 'value': gsd_dtd_factor}, {'position': 3, 'factor': 'DRVRECORD_FACTOR', 'value': drvrecord_factor}, {'position': 4, 'factor': 'SR_22_FACTOR', 'value': sr_22_factor}, {'position': 5, 'factor': 'CGR_FACTOR', 'value': cgr_factor}, {'position': 6, 'factor': 'MATUREDEFENSIVE_FACTOR', 'value': maturedefensive_factor}, {'position': 7, 'factor': 'SDD_FACTOR', 'value': sdd_factor}, {'position': 8, 'factor': 'DRVUSE_FACTOR', 'value': drvuse_factor}, {'position': 9, 'factor': 'DRVR_FACTOR', 'value': drvr_factor}]) AS c FROM clean
)
SELECT case_no, client_id, CAST(c.position AS INTEGER) AS position, c.factor AS factor,
       max(CASE WHEN coverage = 'BI' THEN c.value END) AS BI,
       max(CASE WHEN coverage = 'PD' THEN c.value END) AS PD,
       max(CASE WHEN coverage = 'MP' THEN c.value END) AS MP,
       max(CASE WHEN coverage = 'UIM' THEN c.value END) AS UIM,
       max(CASE WHEN coverage = 'UMP' THEN c.value END) AS UMP,
       max(CASE WHEN coverage = 'UIMPD' THEN c.value END) AS UIMPD,
       max(CASE WHEN coverage = 'CMP' THEN c.value END) AS CMP,
       max(CASE WHEN coverage = 'COL' THEN c.value END) AS COL,
       max(CASE WHEN coverage = 'PIP' THEN c.value END) AS PIP,
       max(CASE WHEN coverage = 'UMB' THEN c.value END) AS UMB,
       max(CASE WHEN coverage = 'PIPAdd' THEN c.value END) AS PIPAdd,
       max(CASE WHEN coverage = 'ILB' THEN c.value END) AS ILB,
       max(CASE WHEN coverage = 'ADB' THEN c.value END) AS ADB,
       max(CASE WHEN coverage = 'TDB' THEN c.value END) AS TDB,
       max(CASE WHEN coverage = 'FUN' THEN c.value END) AS FUN,
       max(CASE WHEN coverage = 'TL' THEN c.value END) AS TL,
       max(CASE WHEN coverage = 'TE' THEN c.value END) AS TE
FROM cells GROUP BY case_no, client_id, c.position, c.factor
