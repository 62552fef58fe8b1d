-- Premium template names that match no column of the in-force coverage table.
SELECT position, name FROM control_lists
WHERE list_name = 'premium_template'
  AND lower(name) NOT IN ('pol_num', 'pol_symbol', 'unit',
    'bi_limit', 'bi_system_prem', 'pd_limit', 'pd_system_prem', 'mp_limit', 'mp_system_prem',
    'uim_limit', 'uim_system_prem', 'ump_limit', 'ump_system_prem', 'uimpd_limit', 'uimpd_system_prem',
    'cmp_limit', 'cmp_system_prem', 'col_limit', 'col_system_prem', 'pip_limit', 'pip_system_prem',
    'umb_limit', 'umb_system_prem', 'pipadd_limit', 'pipadd_system_prem', 'ilb_limit', 'ilb_system_prem',
    'adb_limit', 'adb_system_prem', 'tdb_limit', 'tdb_system_prem', 'fun_limit', 'fun_system_prem',
    'tl_limit', 'tl_system_prem', 'te_limit', 'te_system_prem', 'eee_limit', 'eee_system_prem',
    'pol_beg_ts', 'pol_end_ts', 'cov_beg_ts', 'cov_end_ts', 'risk_state', 'pre_split_pol_num', 'pol_sql_key')
