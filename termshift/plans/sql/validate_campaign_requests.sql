SELECT request_id, verdict,
       if(verdict = 'ok', if(keyword = '', 'SLC', keyword), NULL) AS keyword,
       if(verdict = 'ok', packages, NULL) AS packages,
       if(verdict = 'ok', try_cast(shift_days AS INTEGER), NULL) AS shift_days,
       if(verdict = 'ok', run_mode = '1' AND fix_unpaid IN ('', 'y', 'Y'), NULL) AS fix_unpaid,
       if(verdict = 'ok', run_mode = '1' AND fix_abnormal IN ('', 'y', 'Y'), NULL) AS fix_abnormal
FROM verdicts
