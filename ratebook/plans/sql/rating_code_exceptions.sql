-- Per state, policy versions whose prior BI limit is Unknown or whose payment type is ERROR.
SELECT risk_state, count(*) AS versions,
       count(*) FILTER (WHERE CASE rtrim(prior_bi_limit)
         WHEN '$10,000/Person-$20,000/Accident' THEN '1010/20'
         WHEN '$15,000/Person-$30,000/Accident' THEN '15/30'
         WHEN '$20,000/Person-$40,000/Accident' THEN '20/40'
         WHEN '$25,000/Person-$50,000/Accident' THEN '25/50'
         WHEN '$30,000/Person-$60,000/Accident' THEN '30/60'
         WHEN '$50,000/Person-$100,000/Accident' THEN '50/100'
         WHEN '$100,000/Person-$300,000/Accident' THEN '100/300'
         WHEN '$250,000/Person-$500,000/Accident' THEN '250/500'
         WHEN '$300,000/Person-$500,000/Accident' THEN '300/500'
         WHEN '$500,000/Person-$500,000/Accident' THEN '500/500'
         WHEN '$500,000/Person-$1,000,000/Accident' THEN '500/1M'
         WHEN '$1,000,000/Person-$1,000,000/Accident' THEN '1M/1M'
         WHEN '25000/50000' THEN '25/50'
         WHEN '50000/100000' THEN '50/100'
         WHEN '100000/300000' THEN '100/300'
         WHEN '250000/500000' THEN '250/500'
         ELSE 'Unknown' END = 'Unknown') AS unknown_prior_bi,
       count(*) FILTER (WHERE CASE WHEN starts_with(rtrim(ars_bill_class), 'SPA') THEN 'AN'
            WHEN starts_with(rtrim(ars_bill_class), 'SP5') THEN 'IN'
            WHEN starts_with(rtrim(ars_bill_class), 'PR') THEN 'PAYROLL'
            WHEN starts_with(rtrim(ars_bill_class), 'EF') AND ends_with(rtrim(ars_bill_class), '0') THEN 'EZ10'
            WHEN starts_with(rtrim(ars_bill_class), 'EF') AND ends_with(rtrim(ars_bill_class), '2') THEN 'EZ12'
            ELSE 'ERROR' END = 'ERROR') AS error_payment_type
FROM policy_hist GROUP BY risk_state
