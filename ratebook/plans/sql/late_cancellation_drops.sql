-- Vehicles missing from the 2023-05-31 snapshot only because their row meets a later cancelled version.
SELECT DISTINCT v.pol_sql_key,
       CASE WHEN trim(v.unit) = '' THEN 0 ELSE TRY_CAST(trim(v.unit) AS INTEGER) END AS unit,
       c.hist_beg_eff_ts AS cancel_beg_ts
FROM vehicle_hist v
JOIN policy_hist c
  ON c.pol_sql_key = v.pol_sql_key
 AND c.hist_beg_eff_ts < v.hist_end_eff_ts AND c.hist_end_eff_ts >= v.hist_end_eff_ts
WHERE v.data_source_cc = 'GW'
  AND v.hist_beg_eff_ts <= TIMESTAMP '2023-05-31 00:00:00' AND v.hist_end_eff_ts >= TIMESTAMP '2023-05-31 00:00:00'
  AND rtrim(c.und_code5) = 'Cancelled'
  AND EXISTS (
    SELECT 1 FROM policy_hist p
    WHERE p.pol_sql_key = v.pol_sql_key AND p.data_source_cc = 'GW'
      AND p.risk_state IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
      AND p.policy_eff_date <= DATE '2023-05-31' AND p.policy_exp_date > DATE '2023-05-31'
      AND p.hist_beg_eff_ts <= TIMESTAMP '2023-05-31 00:00:00' AND p.hist_end_eff_ts >= TIMESTAMP '2023-05-31 00:00:00'
      AND rtrim(p.und_code5) <> 'Cancelled' AND substring(p.policy_number, 4, 4) <> '9999')
