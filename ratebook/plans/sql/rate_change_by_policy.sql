-- Per policy term, the second rater's proposed premium change, 2023-05-31.
WITH priced AS (
  SELECT * FROM rater_premiums
  WHERE eval_date = DATE '2023-05-31' AND current_prem IS NOT NULL AND proposed_prem IS NOT NULL
)
SELECT st_abb, pol_sql_key, CAST(sum(current_prem) AS DECIMAL(22,2)) AS current_total,
       CAST(sum(proposed_prem) AS DECIMAL(22,2)) AS proposed_total, CASE WHEN sum(current_prem) <> 0 THEN CAST(sum(proposed_prem) AS DOUBLE) / CAST(sum(current_prem) AS DOUBLE) - 1 END AS change, count(*) AS coverages
FROM priced GROUP BY st_abb, pol_sql_key
