-- The distinct payroll workers the account export keeps.
SELECT DISTINCT w.company, w.emp_no, w.person_key
FROM worker w
LEFT JOIN employee h
  ON upper(rtrim('0' || w.company)) = upper(rtrim(h.employer)) AND upper(rtrim(w.emp_no)) = upper(rtrim(h.emp_no))
LEFT JOIN job_position p
  ON upper(rtrim(h.employer)) = upper(rtrim(p.employer)) AND upper(rtrim(h.position)) = upper(rtrim(p.position))
LEFT JOIN payroll_assignment a
  ON upper(rtrim(a.person_key)) = upper(rtrim(w.person_key)) AND a.expiry = 99999999
WHERE trim(w.emp_no) IN ('100000', '100010', '100002')
   OR (upper(rtrim(w.status)) <> 'ZZ' AND upper(rtrim(w.company)) = '01' AND upper(rtrim(w.job_subcode)) <> 'DTE'
       AND upper(rtrim(w.dept)) <> 'SHP' AND upper(rtrim(w.pay_company)) <> 'XX'
       AND ((upper(rtrim(w.job_class)) = 'DRV' AND upper(w.control_group) LIKE 'D%'
             AND upper(rtrim(a.group_code)) IN ('210', '210P', '330', '330P', '415', '520'))
         OR (upper(rtrim(w.job_class)) = 'OFF' AND upper(rtrim(h.level2)) = 'DED'
             AND upper(rtrim(h.level4)) IN ('FFL', 'TNL', 'ATL') AND upper(rtrim(p.org_level)) IN ('35', '31'))))
