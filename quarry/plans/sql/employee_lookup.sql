-- First thirteen roster columns for employees with the given first names, leavers included;
-- the supervisor joins add no column but repeat rows.
SELECT e.employer, right(e.emp_no, 6) AS ee_id, e.full_name AS complete_name, e.level1 AS company,
       e.level2 AS sbu, e.level3 AS dept,
       concat_ws('-', coalesce(rtrim(e.level1), ''), coalesce(rtrim(e.level2), ''),
                 coalesce(rtrim(e.level3), ''), coalesce(rtrim(e.level4), '')) AS org_code,
       e.position, e.title, e.security, p.org_level, e.email,
       CASE WHEN e.adjusted_flag = 0 THEN e.original_hire ELSE e.adjusted_hire END AS recent_hire
FROM employee e
LEFT JOIN job_position p
  ON upper(rtrim(e.employer)) = upper(rtrim(p.employer)) AND upper(rtrim(e.position)) = upper(rtrim(p.position))
LEFT JOIN supervisor_link l
  ON upper(rtrim(e.employer)) = upper(rtrim(l.employer)) AND upper(rtrim(e.emp_no)) = upper(rtrim(l.emp_no))
LEFT JOIN employee s
  ON upper(rtrim(l.sup_employer)) = upper(rtrim(s.employer)) AND upper(rtrim(l.sup_emp_no)) = upper(rtrim(s.emp_no))
WHERE upper(rtrim(e.first_name)) IN ('TORLUM', 'ZEISK')
