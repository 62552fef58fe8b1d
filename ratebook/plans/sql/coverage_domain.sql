-- Limit and premium column names carried by the 2023-05-31 extract, all states.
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
), codes AS (SELECT DISTINCT coverage_cd FROM versions)
SELECT string_agg(coverage_cd || '_Limit', ',' ORDER BY coverage_cd COLLATE "C") AS limit_columns,
       string_agg(coverage_cd || '_System_Prem', ',' ORDER BY coverage_cd COLLATE "C") AS premium_columns
FROM codes
