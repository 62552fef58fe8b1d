-- The rater's separate limit fields split out of each packed lookup value.
WITH t AS (
  SELECT *, string_split(gw_rater_value, ' ') AS tok,
         (st_abb IN ('MD', 'PA') AND gw_cov_peril = 'UMB') AS is_um,
         (st_abb IN ('MD', 'PA') AND gw_cov_peril = 'UIM') AS is_uim,
         (st_abb IN ('AZ', 'MN') AND gw_cov_peril = 'CMP') AS is_cmp,
         (st_abb = 'MN' AND gw_cov_peril = 'PIP') AS is_pip,
         (st_abb = 'PA' AND gw_cov_peril = 'MP') AS is_mp
  FROM limit_conversion
)
SELECT st_abb, gw_cov_peril, gw_hdb_value, gw_rater_value,
       CASE WHEN is_um OR is_uim OR is_cmp OR is_pip THEN tok[1]
            WHEN is_mp AND gw_rater_value IN ('177.5', '177.5EM') THEN ''
            WHEN is_mp AND gw_rater_value = '100EM' THEN '100000'
            ELSE gw_rater_value END AS limit_value,
       CASE WHEN is_um THEN tok[2] WHEN is_pip THEN tok[4] END AS option_1,
       CASE WHEN is_uim THEN tok[2] END AS option_2,
       CASE WHEN is_cmp THEN tok[2] END AS full_glass,
       CASE WHEN is_pip THEN tok[2] END AS work_loss,
       CASE WHEN is_pip THEN tok[3] END AS pip_deductible,
       CASE WHEN is_mp THEN CASE WHEN gw_rater_value IN ('177.5', '177.5EM') THEN '177500' ELSE '' END END
         AS combined_medical,
       CASE WHEN is_mp THEN CASE WHEN gw_rater_value IN ('177.5EM', '100EM') THEN 'EMB' ELSE '' END END
         AS extraordinary_medical
FROM t
