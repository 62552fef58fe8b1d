-- Per policy term, the n-th in-force vehicle beside the n-th rated driver, all states, 2023-05-31.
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
), vn AS (
  SELECT *, row_number() OVER (PARTITION BY pol_sql_key
           ORDER BY unit ASC NULLS FIRST, veh_beg_ts, veh_end_ts, pol_beg_ts) AS ordinal FROM v
), dn AS (
  SELECT *, row_number() OVER (PARTITION BY pol_sql_key
           ORDER BY driver_id DESC NULLS LAST, drv_beg_ts, drv_end_ts, pol_beg_ts) AS ordinal FROM d
), counts AS (
  SELECT coalesce(a.pol_sql_key, b.pol_sql_key) AS pol_sql_key,
         coalesce(a.n, 0) AS vehicle_count, coalesce(b.n, 0) AS driver_count
  FROM (SELECT pol_sql_key, count(*) AS n FROM v GROUP BY 1) a
  FULL JOIN (SELECT pol_sql_key, count(*) AS n FROM d GROUP BY 1) b ON a.pol_sql_key = b.pol_sql_key
)
SELECT coalesce(vn.pol_sql_key, dn.pol_sql_key) AS pol_sql_key,
       CAST(coalesce(vn.ordinal, dn.ordinal) AS INTEGER) AS ordinal,
       coalesce(vn.policy_id, dn.policy_id) AS policy_id,
       coalesce(vn.risk_state, dn.risk_state) AS risk_state,
       vn.unit, dn.driver_id,
       CAST(c.vehicle_count AS INTEGER) AS vehicle_count, CAST(c.driver_count AS INTEGER) AS driver_count
FROM vn FULL JOIN dn ON vn.pol_sql_key = dn.pol_sql_key AND vn.ordinal = dn.ordinal
JOIN counts c ON c.pol_sql_key = coalesce(vn.pol_sql_key, dn.pol_sql_key)
