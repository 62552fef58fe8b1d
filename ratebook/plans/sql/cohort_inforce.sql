-- The MD in-force vehicle snapshot on 2023-05-31 with no cohort narrowing.
WITH v AS (
WITH pol AS (
  SELECT * FROM policy_hist
  WHERE data_source_cc = 'GW' AND risk_state IN ('MD')
    AND policy_eff_date <= DATE '2023-05-31' AND policy_exp_date > DATE '2023-05-31'
    AND rtrim(und_code5) <> 'Cancelled' AND substring(policy_number, 4, 4) <> '9999'
), veh AS (
  SELECT * FROM vehicle_hist
  WHERE data_source_cc = 'GW'
    AND hist_beg_eff_ts <= TIMESTAMP '2023-05-31 00:00:00'
    AND hist_end_eff_ts >= TIMESTAMP '2023-05-31 00:00:00'
)
SELECT p.pol_sql_key, v.vehicle_type, p.policy_eff_date, substring(p.pol_sql_key, 4, 11) AS policy_id,
       substring(p.policy_number, 1, 3) AS policy_symbol,
       CASE WHEN trim(v.unit) = '' THEN 0 ELSE TRY_CAST(trim(v.unit) AS INTEGER) END AS unit,
       p.risk_state, v.hist_beg_eff_ts AS veh_beg_ts, v.hist_end_eff_ts AS veh_end_ts,
       p.hist_beg_eff_ts AS pol_beg_ts, p.hist_end_eff_ts AS pol_end_ts
FROM pol p JOIN veh v
  ON p.pol_sql_key = v.pol_sql_key
 AND p.hist_beg_eff_ts < v.hist_end_eff_ts AND p.hist_end_eff_ts >= v.hist_end_eff_ts
)
SELECT pol_sql_key, policy_id, policy_symbol, unit, risk_state, veh_beg_ts, veh_end_ts, pol_beg_ts, pol_end_ts,
       policy_eff_date, vehicle_type
FROM v
