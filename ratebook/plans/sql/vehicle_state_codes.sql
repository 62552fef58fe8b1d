-- State-dependent vehicle inputs for every vehicle version and its policy version.
SELECT v.pol_sql_key,
       CASE WHEN trim(v.unit) = '' THEN 0 ELSE TRY_CAST(trim(v.unit) AS INTEGER) END AS unit,
       v.hist_beg_eff_ts AS veh_beg_ts, p.hist_beg_eff_ts AS pol_beg_ts, p.risk_state,
       CASE WHEN p.risk_state IN ('CO', 'KS', 'NJ')
            THEN CASE WHEN rtrim(v.first_vehicle) = 'TRUE' THEN '1' ELSE '' END
            ELSE 'n/a' END AS vehicle_index,
       CASE WHEN p.risk_state = 'PA' AND v.pa_tort_ind IS NOT NULL
            THEN CASE WHEN rtrim(v.pa_tort_ind) = 'Y' THEN 'TRUE' ELSE 'FALSE' END ELSE '' END AS pa_tort,
       CASE WHEN p.risk_state = 'NJ' AND v.pa_tort_ind IS NOT NULL
            THEN CASE WHEN rtrim(v.pa_tort_ind) = 'Y' THEN 'TRUE' ELSE 'FALSE' END ELSE '' END AS nj_lawsuit,
       CASE WHEN trim(v.cph_pyd_sym) = '' THEN trim(v.symbol) ELSE trim(v.cph_pyd_sym) END AS cmp_symbol,
       CASE WHEN trim(v.cll_pyd_sym) = '' THEN trim(v.symbol) ELSE trim(v.cll_pyd_sym) END AS col_symbol,
       CASE WHEN rtrim(v.vehicle_type) = 'CP' AND v.stated_amount = 0 THEN v.cost_new
            ELSE v.stated_amount END AS amount_of_insurance,
       CASE WHEN rtrim(v.vehicle_type) = 'MC' THEN 25 ELSE 0 END AS assigned_driver_age,
       CASE WHEN rtrim(v.vehicle_type) IN ('MC', 'MH') THEN 'FALSE' ELSE '' END AS mature_defensive_ind,
       CASE WHEN trim(substring(v.garage_zipcode, 1, 5)) = '' THEN 0
            ELSE TRY_CAST(trim(substring(v.garage_zipcode, 1, 5)) AS INTEGER) END AS zip5
FROM policy_hist p JOIN vehicle_hist v
  ON p.pol_sql_key = v.pol_sql_key
 AND p.hist_beg_eff_ts < v.hist_end_eff_ts AND p.hist_end_eff_ts >= v.hist_end_eff_ts
