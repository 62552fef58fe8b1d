-- Policies, vehicles and rated drivers in force per state on 2023-05-31.
WITH v AS (
WITH pol AS (
  SELECT * FROM policy_hist
  WHERE data_source_cc = 'GW' AND risk_state IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
    AND policy_eff_date <= DATE '2023-05-31' AND policy_exp_date > DATE '2023-05-31'
    AND rtrim(und_code5) <> 'Cancelled' AND substring(policy_number, 4, 4) <> '9999'
), veh AS (
  SELECT * FROM vehicle_hist
  WHERE data_source_cc = 'GW'
    AND hist_beg_eff_ts <= TIMESTAMP '2023-05-31 00:00:00'
    AND hist_end_eff_ts >= TIMESTAMP '2023-05-31 00:00:00'
)
SELECT p.pol_sql_key, substring(p.pol_sql_key, 4, 11) AS policy_id,
       substring(p.policy_number, 1, 3) AS policy_symbol,
       CASE WHEN trim(v.unit) = '' THEN 0 ELSE TRY_CAST(trim(v.unit) AS INTEGER) END AS unit,
       p.risk_state, v.hist_beg_eff_ts AS veh_beg_ts, v.hist_end_eff_ts AS veh_end_ts,
       p.hist_beg_eff_ts AS pol_beg_ts, p.hist_end_eff_ts AS pol_end_ts
FROM pol p JOIN veh v
  ON p.pol_sql_key = v.pol_sql_key
 AND p.hist_beg_eff_ts < v.hist_end_eff_ts AND p.hist_end_eff_ts >= v.hist_end_eff_ts
), d AS (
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
SELECT p.pol_sql_key, substring(p.pol_sql_key, 4, 11) AS policy_id, p.risk_state, d.driver_id,
       p.policy_eff_date, d.hist_beg_eff_ts AS drv_beg_ts, d.hist_end_eff_ts AS drv_end_ts,
       p.hist_beg_eff_ts AS pol_beg_ts, p.hist_end_eff_ts AS pol_end_ts,
       CAST(floor(date_diff('day', d.birth_date, p.policy_eff_date) * 8 / 1461) / 2 AS DECIMAL(6,1)) AS calc_age,
       CAST(floor(date_diff('day', d.license_date, p.policy_eff_date) * 8 / 1461) / 2 AS DECIMAL(6,1)) AS years_licensed,
       d.driver_age AS stored_age
FROM pol p JOIN drv d
  ON p.pol_sql_key = d.pol_sql_key
 AND p.hist_beg_eff_ts < d.hist_end_eff_ts AND p.hist_end_eff_ts >= d.hist_end_eff_ts
), s AS (SELECT risk_state FROM v UNION SELECT risk_state FROM d)
SELECT s.risk_state,
       (SELECT count(DISTINCT pol_sql_key) FROM (SELECT pol_sql_key, risk_state FROM v UNION ALL SELECT pol_sql_key, risk_state FROM d) x
         WHERE x.risk_state IS NOT DISTINCT FROM s.risk_state) AS policies,
       (SELECT count(DISTINCT (pol_sql_key, unit)) FROM v WHERE v.risk_state IS NOT DISTINCT FROM s.risk_state) AS vehicles,
       (SELECT count(*) FROM v WHERE v.risk_state IS NOT DISTINCT FROM s.risk_state) AS vehicle_rows,
       (SELECT count(DISTINCT (pol_sql_key, driver_id)) FROM d WHERE d.risk_state IS NOT DISTINCT FROM s.risk_state) AS drivers,
       (SELECT count(*) FROM d WHERE d.risk_state IS NOT DISTINCT FROM s.risk_state) AS driver_rows
FROM s
