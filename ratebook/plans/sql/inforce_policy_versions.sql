-- Policy versions in force in all states on 2023-05-31.
SELECT pol_sql_key, substring(pol_sql_key, 4, 11) AS policy_id,
       substring(policy_number, 1, 3) AS policy_symbol, risk_state,
       policy_eff_date, policy_exp_date,
       hist_beg_eff_ts AS pol_beg_ts, hist_end_eff_ts AS pol_end_ts
FROM policy_hist
WHERE data_source_cc = 'GW'
  AND hist_beg_eff_ts <= TIMESTAMP '2023-05-31 00:00:00'
  AND hist_end_eff_ts >= TIMESTAMP '2023-05-31 00:00:00'
  AND risk_state IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
  AND policy_eff_date <= DATE '2023-05-31' AND policy_exp_date > DATE '2023-05-31'
  AND rtrim(und_code5) <> 'Cancelled'
  AND substring(policy_number, 4, 4) <> '9999'
