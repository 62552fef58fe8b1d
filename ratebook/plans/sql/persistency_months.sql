-- Whole months with the prior carrier at each policy version's term start.
SELECT pol_sql_key, hist_beg_eff_ts AS pol_beg_ts,
       CAST(12 * (year(policy_eff_date) - year(prior_carr_eff_date))
            + (month(policy_eff_date) - month(prior_carr_eff_date))
            - CASE WHEN day(policy_eff_date) < day(prior_carr_eff_date) THEN 1 ELSE 0 END AS INTEGER)
         AS persistency_months
FROM policy_hist
