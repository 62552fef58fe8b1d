-- The review list as a worklist with a case label and empty notes.
SELECT case_no, 'ws-' || CAST(case_no AS VARCHAR) AS case_label, veh_type, policy_symbol, unit, policy_number,
       '' AS rater_issue, '' AS pricing_issue
FROM review_list
