-- Per state and filing, the second rater's indicated change for terms written under that filing, 2023-05-31.
WITH priced AS (
  SELECT * FROM rater_premiums
  WHERE eval_date = DATE '2023-05-31' AND current_prem IS NOT NULL AND proposed_prem IS NOT NULL
), terms AS (
  SELECT pol_sql_key, max(policy_eff_date) AS term_eff_date FROM policy_hist GROUP BY pol_sql_key
), dated AS (
  SELECT p.*, t.term_eff_date FROM priced p LEFT JOIN terms t ON t.pol_sql_key = p.pol_sql_key
), tagged AS (
  SELECT d.*,
         (SELECT max({'d': f.effective_date, 'id': f.filing_id, 'c': f.filed_change})
            FROM rate_filings f WHERE f.st_abb = d.st_abb AND f.effective_date <= d.term_eff_date) AS f
  FROM dated d
)
SELECT st_abb, f.id AS filing_id, max(f.c) AS filed_change,
       CAST(sum(current_prem) AS DECIMAL(22,2)) AS current_total,
       CAST(sum(proposed_prem) AS DECIMAL(22,2)) AS proposed_total,
       CASE WHEN sum(current_prem) <> 0
            THEN CAST(sum(proposed_prem) AS DOUBLE) / CAST(sum(current_prem) AS DOUBLE) - 1 END AS indicated_change,
       CASE WHEN sum(current_prem) <> 0
            THEN CAST(sum(proposed_prem) AS DOUBLE) / CAST(sum(current_prem) AS DOUBLE) - 1 END
         - CAST(max(f.c) AS DOUBLE) AS difference,
       count(*) AS rows
FROM tagged GROUP BY st_abb, f.id
