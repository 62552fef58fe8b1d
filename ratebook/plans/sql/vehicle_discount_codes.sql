-- Discount and rate-level codes of every vehicle version.
SELECT pol_sql_key,
       CASE WHEN trim(unit) = '' THEN 0 ELSE TRY_CAST(trim(unit) AS INTEGER) END AS unit,
       hist_beg_eff_ts AS veh_beg_ts,
       coalesce(rtrim(prior_ins) <> 'N', true) AS prior_insurance,
       CASE WHEN rtrim(gold_star_rate_level) = 'Platinum' THEN 'P'
            WHEN rtrim(gold_star_rate_level) = 'Gold Star' THEN '2' ELSE '3' END AS rate_level,
       coalesce(rtrim(loan_lease_gw) = 'Y', false) AS loan_lease,
       coalesce(rtrim(antilock_brake_ind) IN ('Y', '2'), false) AS anti_lock,
       CASE WHEN rtrim(pkg_disc_ind) = 'N' THEN 'FALSE' ELSE pkg_disc_ind END AS package_discount,
       CASE WHEN rtrim(passive_restraint) = 'N' THEN 'FALSE' ELSE trim(passive_restraint) END AS passive_restraint,
       CASE WHEN rtrim(antitheft_device) IN ('', 'N') THEN 'FALSE' ELSE antitheft_device END AS anti_theft
FROM vehicle_hist
