-- Alternative age and licensed-years roundings for rated drivers, all states, 2023-05-31.
WITH r AS (
WITH pol AS (
  SELECT * FROM policy_hist
  WHERE data_source_cc = 'GW'
    AND risk_state IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
    AND policy_eff_date <= DATE '2023-05-31' AND policy_exp_date > DATE '2023-05-31'
    AND rtrim(und_code5) <> 'Cancelled' AND substring(pol_sql_key, 4, 4) <> '9999'
), drv AS (
  SELECT * FROM driver_hist
  WHERE data_source_cc = 'GW'
    AND hist_beg_eff_ts <= TIMESTAMP '2023-05-31 00:00:00'
    AND hist_end_eff_ts >= TIMESTAMP '2023-05-31 00:00:00'
    AND rtrim(excluded_ind) <> 'Y'
)
SELECT p.pol_sql_key, d.license_date, substring(p.pol_sql_key, 4, 11) AS policy_id, p.risk_state, d.driver_id,
       p.policy_eff_date, d.hist_beg_eff_ts AS drv_beg_ts, d.hist_end_eff_ts AS drv_end_ts,
       p.hist_beg_eff_ts AS pol_beg_ts, p.hist_end_eff_ts AS pol_end_ts,
       CAST(floor(date_diff('day', d.birth_date, p.policy_eff_date) * 8 / 1461) / 2 AS DECIMAL(6,1)) AS calc_age,
       CAST(floor(date_diff('day', d.license_date, p.policy_eff_date) * 8 / 1461) / 2 AS DECIMAL(6,1)) AS years_licensed,
       d.driver_age AS stored_age
FROM pol p JOIN drv d
  ON p.pol_sql_key = d.pol_sql_key
 AND p.hist_beg_eff_ts < d.hist_end_eff_ts AND p.hist_end_eff_ts >= d.hist_end_eff_ts
), y AS (
  SELECT *, date_diff('day', license_date, policy_eff_date) * 4 AS q FROM r
)
SELECT pol_sql_key, driver_id, drv_beg_ts, pol_beg_ts,
       CAST(CASE WHEN stored_age >= 25 THEN floor(stored_age)
                 WHEN stored_age < floor(stored_age) + 0.5 THEN floor(stored_age)
                 ELSE floor(stored_age) + 0.5 END AS DECIMAL(6,1)) AS age_alt,
       CAST(CASE WHEN (q - 1461 * floor(q / 1461)) * 2 < 1461 THEN floor(q / 1461)
                 ELSE floor(q / 1461) + 1 END AS BIGINT) AS years_licensed_nearest,
       CAST(floor(q / 1461) AS BIGINT) AS years_licensed_floor
FROM y
