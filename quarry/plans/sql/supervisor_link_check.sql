-- Each distinct supervisor pair named by a link, found or not in the HR master (trailing blanks ignored).
SELECT p.sup_employer, p.sup_emp_no,
       EXISTS (SELECT 1 FROM employee e
               WHERE rtrim(e.employer) = rtrim(p.sup_employer) AND rtrim(e.emp_no) = rtrim(p.sup_emp_no)) AS found
FROM (SELECT DISTINCT sup_employer, sup_emp_no FROM supervisor_link) p
