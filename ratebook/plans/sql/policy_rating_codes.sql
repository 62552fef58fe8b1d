-- Group discount, payment type and paperless discount of every policy version.
SELECT pol_sql_key, hist_beg_eff_ts AS pol_beg_ts,
       substring(pol_sql_key, 4, 11) AS policy_id, substring(policy_number, 1, 3) AS policy_symbol,
       CASE WHEN rtrim(sales_code) IN ('0069', '0227', '0500', '0502', '0549') THEN 'EP01'
            ELSE group_rate_level END AS group_discount,
       CASE WHEN starts_with(rtrim(ars_bill_class), 'SPA') THEN 'AN'
            WHEN starts_with(rtrim(ars_bill_class), 'SP5') THEN 'IN'
            WHEN starts_with(rtrim(ars_bill_class), 'PR') THEN 'PAYROLL'
            WHEN starts_with(rtrim(ars_bill_class), 'EF') AND ends_with(rtrim(ars_bill_class), '0') THEN 'EZ10'
            WHEN starts_with(rtrim(ars_bill_class), 'EF') AND ends_with(rtrim(ars_bill_class), '2') THEN 'EZ12'
            ELSE 'ERROR' END AS payment_type,
       coalesce(rtrim(edoc_disc) <> 'N', true) AS paperless_discount
FROM policy_hist
