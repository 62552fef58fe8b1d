-- Rater limits and system premiums per in-force vehicle and validity bounds, 2023-05-31, all states.
WITH versions AS (
WITH pol AS (
  SELECT * FROM policy_hist
  WHERE risk_state IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
    AND policy_eff_date <= DATE '2023-05-31' AND policy_exp_date > DATE '2023-05-31'
    AND rtrim(und_code5) <> 'Cancelled' AND substring(policy_number, 4, 4) <> '9999'
), cov AS (
  SELECT * FROM coverage_hist
  WHERE data_source_cc = 'GW'
    AND hist_beg_eff_ts <= TIMESTAMP '2023-05-31 00:00:00'
    AND hist_end_eff_ts >= TIMESTAMP '2023-05-31 00:00:00'
), keyed AS (
  SELECT c.pol_sql_key, c.policy_number, c.unit, c.coverage_cd, p.risk_state,
         CASE
           WHEN p.risk_state = 'PA' AND c.coverage_cd IN ('UIM', 'UMB')
             THEN rtrim(coalesce(c.coverage_limit, '') || '_' || coalesce(c.stacking_ind, ''))
           WHEN p.risk_state = 'MD' AND c.coverage_cd = 'UMB'
             THEN rtrim(coalesce(c.coverage_limit, '') || '_' || coalesce(c.cov_option, ''))
           WHEN p.risk_state = 'NJ' AND c.coverage_cd = 'PIP'
             THEN rtrim(coalesce(c.coverage_limit, '') || '_' || coalesce(c.cov_option, '') || '_'
                        || coalesce(c.pip_med_option, '') || '_' || coalesce(c.nj_ext_med_limit, ''))
           ELSE c.coverage_limit
         END AS limit_key,
         c.cov_premium_amt, c.hist_beg_eff_ts AS cov_beg_ts, c.hist_end_eff_ts AS cov_end_ts,
         p.hist_beg_eff_ts AS pol_beg_ts, p.hist_end_eff_ts AS pol_end_ts
  FROM pol p JOIN cov c
    ON p.pol_sql_key = c.pol_sql_key
   AND p.hist_beg_eff_ts < c.hist_end_eff_ts AND p.hist_end_eff_ts >= c.hist_end_eff_ts
)
SELECT k.pol_sql_key, k.policy_number,
       CASE WHEN trim(k.unit) = '' THEN 0 ELSE TRY_CAST(trim(k.unit) AS INTEGER) END AS unit,
       k.coverage_cd, k.risk_state, k.limit_key, l.gw_rater_value AS rater_limit,
       k.cov_premium_amt, k.cov_beg_ts, k.cov_end_ts, k.pol_beg_ts, k.pol_end_ts
FROM keyed k LEFT JOIN limit_conversion l
  ON l.st_abb = k.risk_state AND l.gw_cov_peril = k.coverage_cd AND l.gw_hdb_value = k.limit_key
)
SELECT substring(pol_sql_key, 4, 11) AS pol_num, substring(policy_number, 1, 3) AS pol_symbol, unit,
       max(CASE WHEN coverage_cd = 'BI' THEN rater_limit END) AS BI_Limit,
       max(CASE WHEN coverage_cd = 'PD' THEN rater_limit END) AS PD_Limit,
       max(CASE WHEN coverage_cd = 'MP' THEN rater_limit END) AS MP_Limit,
       max(CASE WHEN coverage_cd = 'UIM' THEN rater_limit END) AS UIM_Limit,
       max(CASE WHEN coverage_cd = 'UMP' THEN rater_limit END) AS UMP_Limit,
       max(CASE WHEN coverage_cd = 'UIMPD' THEN rater_limit END) AS UIMPD_Limit,
       max(CASE WHEN coverage_cd = 'CMP' THEN rater_limit END) AS CMP_Limit,
       max(CASE WHEN coverage_cd = 'COL' THEN rater_limit END) AS COL_Limit,
       max(CASE WHEN coverage_cd = 'PIP' THEN rater_limit END) AS PIP_Limit,
       max(CASE WHEN coverage_cd = 'UMB' THEN rater_limit END) AS UMB_Limit,
       max(CASE WHEN coverage_cd = 'PIPAdd' THEN rater_limit END) AS PIPAdd_Limit,
       max(CASE WHEN coverage_cd = 'ILB' THEN rater_limit END) AS ILB_Limit,
       max(CASE WHEN coverage_cd = 'ADB' THEN rater_limit END) AS ADB_Limit,
       max(CASE WHEN coverage_cd = 'TDB' THEN rater_limit END) AS TDB_Limit,
       max(CASE WHEN coverage_cd = 'FUN' THEN rater_limit END) AS FUN_Limit,
       max(CASE WHEN coverage_cd = 'TL' THEN rater_limit END) AS TL_Limit,
       max(CASE WHEN coverage_cd = 'TE' THEN rater_limit END) AS TE_Limit,
       max(CASE WHEN coverage_cd = 'EEE' THEN rater_limit END) AS EEE_Limit,
       max(CASE WHEN coverage_cd = 'BI' THEN cov_premium_amt END) AS BI_System_Prem,
       max(CASE WHEN coverage_cd = 'PD' THEN cov_premium_amt END) AS PD_System_Prem,
       max(CASE WHEN coverage_cd = 'MP' THEN cov_premium_amt END) AS MP_System_Prem,
       max(CASE WHEN coverage_cd = 'UIM' THEN cov_premium_amt END) AS UIM_System_Prem,
       max(CASE WHEN coverage_cd = 'UMP' THEN cov_premium_amt END) AS UMP_System_Prem,
       max(CASE WHEN coverage_cd = 'UIMPD' THEN cov_premium_amt END) AS UIMPD_System_Prem,
       max(CASE WHEN coverage_cd = 'CMP' THEN cov_premium_amt END) AS CMP_System_Prem,
       max(CASE WHEN coverage_cd = 'COL' THEN cov_premium_amt END) AS COL_System_Prem,
       max(CASE WHEN coverage_cd = 'PIP' THEN cov_premium_amt END) AS PIP_System_Prem,
       max(CASE WHEN coverage_cd = 'UMB' THEN cov_premium_amt END) AS UMB_System_Prem,
       max(CASE WHEN coverage_cd = 'PIPAdd' THEN cov_premium_amt END) AS PIPAdd_System_Prem,
       max(CASE WHEN coverage_cd = 'ILB' THEN cov_premium_amt END) AS ILB_System_Prem,
       max(CASE WHEN coverage_cd = 'ADB' THEN cov_premium_amt END) AS ADB_System_Prem,
       max(CASE WHEN coverage_cd = 'TDB' THEN cov_premium_amt END) AS TDB_System_Prem,
       max(CASE WHEN coverage_cd = 'FUN' THEN cov_premium_amt END) AS FUN_System_Prem,
       max(CASE WHEN coverage_cd = 'TL' THEN cov_premium_amt END) AS TL_System_Prem,
       max(CASE WHEN coverage_cd = 'TE' THEN cov_premium_amt END) AS TE_System_Prem,
       max(CASE WHEN coverage_cd = 'EEE' THEN cov_premium_amt END) AS EEE_System_Prem,
       pol_beg_ts, pol_end_ts, cov_beg_ts, cov_end_ts,
       risk_state, policy_number AS pre_split_pol_num, pol_sql_key
FROM versions
WHERE rater_limit IS NOT NULL OR cov_premium_amt IS NOT NULL
GROUP BY pol_sql_key, policy_number, unit, risk_state, pol_beg_ts, pol_end_ts, cov_beg_ts, cov_end_ts
