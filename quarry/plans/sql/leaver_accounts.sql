-- People who left by the HR master and still have a directory username in payroll.
SELECT DISTINCT w.company, w.emp_no, w.person_key, w.status, e.term_date, a.value AS username
FROM employee e
JOIN worker w ON upper(rtrim('0' || w.company)) = upper(rtrim(e.employer)) AND upper(rtrim(w.emp_no)) = upper(rtrim(e.emp_no))
JOIN worker_attribute a ON upper(rtrim(a.company)) = upper(rtrim(w.company))
 AND upper(rtrim(a.person_key)) = upper(rtrim(w.person_key))
WHERE e.term_code <> 0 AND a.name = 'SSO_EMAIL' AND trim(a.value) <> ''
