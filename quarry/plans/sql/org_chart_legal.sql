-- Distinct active staff of one department with the supervisor's name; rows equal
-- ignoring case and trailing blanks collapse to the smallest spelling.
WITH staff AS (
    SELECT * FROM employee
    WHERE term_code = 0 AND upper(rtrim(level1)) = '001' AND upper(rtrim(level2)) = 'ADM' AND upper(rtrim(level3)) = 'LEG'
), joined AS (
    SELECT right(e.emp_no, 6) AS employee_id, e.check_name AS name, e.level3 AS dept, e.title,
           s.check_name AS reports_to
    FROM staff e
    LEFT JOIN supervisor_link l
      ON upper(rtrim(e.employer)) = upper(rtrim(l.employer)) AND upper(rtrim(e.emp_no)) = upper(rtrim(l.emp_no))
    LEFT JOIN employee s
      ON upper(rtrim(l.sup_employer)) = upper(rtrim(s.employer)) AND upper(rtrim(l.sup_emp_no)) = upper(rtrim(s.emp_no))
), folded AS (
    SELECT min(struct_pack(employee_id := employee_id, name := name, title := title, reports_to := reports_to)) AS r
    FROM joined
    GROUP BY upper(rtrim(employee_id)), upper(rtrim(name)), upper(rtrim(title)), upper(rtrim(reports_to))
)
SELECT r.employee_id AS employee_id, r.name AS name, r.title AS title, r.reports_to AS reports_to FROM folded
