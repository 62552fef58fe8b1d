-- What joined, left, renewed or changed premium between 2023-04-30 and 2023-05-31, all states.
WITH days AS (
  SELECT * FROM (VALUES ('old', DATE '2023-04-30'), ('new', DATE '2023-05-31')) AS t(side, day)
), pol AS (
  SELECT side, day, p.* FROM days, policy_hist p
  WHERE risk_state IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
    AND policy_eff_date <= day AND policy_exp_date > day
    AND rtrim(und_code5) <> 'Cancelled' AND substring(policy_number, 4, 4) <> '9999'
), vehicles AS (
  SELECT p.side, p.pol_sql_key, p.risk_state,
         CASE WHEN trim(v.unit) = '' THEN 0 ELSE TRY_CAST(trim(v.unit) AS INTEGER) END AS unit
  FROM pol p JOIN vehicle_hist v
    ON p.pol_sql_key = v.pol_sql_key AND p.data_source_cc = 'GW' AND v.data_source_cc = 'GW'
   AND v.hist_beg_eff_ts <= p.day AND v.hist_end_eff_ts >= p.day
   AND p.hist_beg_eff_ts < v.hist_end_eff_ts AND p.hist_end_eff_ts >= v.hist_end_eff_ts
), premiums AS (
  SELECT p.side, p.pol_sql_key, c.coverage_cd, max(c.cov_premium_amt) AS premium,
         CASE WHEN trim(c.unit) = '' THEN 0 ELSE TRY_CAST(trim(c.unit) AS INTEGER) END AS unit
  FROM pol p JOIN coverage_hist c
    ON p.pol_sql_key = c.pol_sql_key AND c.data_source_cc = 'GW'
   AND c.hist_beg_eff_ts <= p.day AND c.hist_end_eff_ts >= p.day
   AND p.hist_beg_eff_ts < c.hist_end_eff_ts AND p.hist_end_eff_ts >= c.hist_end_eff_ts
  GROUP BY ALL
), terms AS (
  SELECT v.side, substring(v.pol_sql_key, 1, 10) AS policy, v.unit, v.pol_sql_key, max(v.risk_state) AS risk_state,
         (SELECT sum(premium) FROM premiums c
          WHERE c.side = v.side AND c.pol_sql_key = v.pol_sql_key AND c.unit = v.unit) AS premium
  FROM vehicles v GROUP BY v.side, v.pol_sql_key, v.unit
), sides AS (
  SELECT side, policy, unit, max(risk_state) AS risk_state, sum(premium) AS premium, list(pol_sql_key) AS own
  FROM terms GROUP BY side, policy, unit
)
SELECT coalesce(n.policy, o.policy) AS policy, coalesce(n.unit, o.unit) AS unit,
       coalesce(n.risk_state, o.risk_state) AS risk_state,
       CASE WHEN o.policy IS NULL THEN 'added' WHEN n.policy IS NULL THEN 'dropped'
            WHEN NOT list_has_any(o.own, n.own) THEN 'renewed' ELSE 'kept' END AS status,
       CAST(o.premium AS DECIMAL(22,2)) AS old_premium, CAST(n.premium AS DECIMAL(22,2)) AS new_premium
FROM (SELECT * FROM sides WHERE side = 'old') o FULL JOIN (SELECT * FROM sides WHERE side = 'new') n
  ON o.policy = n.policy AND o.unit = n.unit
