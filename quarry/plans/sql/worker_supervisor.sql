-- Each payroll worker with the employee number of its supervisor in the same company.
SELECT w.company, w.emp_no, w.person_key, s.emp_no AS supervisor_emp_no
FROM worker w
LEFT JOIN worker s
  ON upper(rtrim(w.company)) = upper(rtrim(s.company)) AND s.person_key = w.sup_person_key
