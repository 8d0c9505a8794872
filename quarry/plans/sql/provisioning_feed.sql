-- Eighteen-column account export of eligible payroll workers; rows equal ignoring case and
-- trailing blanks collapse to the smallest spelling.
WITH combos AS (
    SELECT w.*, h.level2 AS h_level2, h.title AS h_title, a.group_code AS a_group, a.division AS a_division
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
), rows AS (
    SELECT c.emp_no AS employee_id, c.first_name, c.last_name, c.email,
           strftime(try_strptime(CAST(c.hire AS VARCHAR), '%Y%m%d'), '%m/%d/%Y') AS hire_date,
           strftime(try_strptime(CAST(c.birth AS VARCHAR), '%Y%m%d'), '%m/%d') AS birth_date,
           CASE WHEN trim(c.emp_no) IN ('100001', '100012') THEN 'Admin'
                WHEN upper(rtrim(c.job_class)) = 'DRV' THEN 'Employee'
                WHEN upper(rtrim(c.job_class)) = 'OFF' THEN 'Group Manager'
                WHEN upper(rtrim(c.job_class)) = 'EXE' THEN 'Executive Manager'
                ELSE '' END AS role,
           'US' AS country_code, s.emp_no AS supervisor_id, 'en' AS language,
           CASE WHEN upper(rtrim(c.job_class)) = 'DRV' THEN left(c.control_group, 1)
                WHEN upper(rtrim(c.job_class)) = 'OFF' THEN left(c.h_level2, 1) ELSE '' END AS cost_center,
           CASE WHEN upper(rtrim(c.job_class)) = 'DRV' THEN c.a_group ELSE 'OFFICE' END AS payroll_group,
           CASE WHEN upper(rtrim(c.job_class)) = 'DRV' THEN g.description ELSE 'OFFICE' END AS payroll_group_description,
           c.control_group, c.job_class AS security_group,
           CASE WHEN upper(rtrim(c.job_class)) IN ('OFF', 'EXE') THEN c.h_title
                WHEN upper(rtrim(c.job_class)) = 'DRV' AND upper(rtrim(c.job_subcode)) = 'DTE' THEN 'DRIVER TRAINEE'
                WHEN upper(rtrim(c.job_class)) = 'DRV' AND upper(rtrim(c.job_subcode)) = 'DTR' THEN 'DRIVER TRAINER'
                ELSE 'DRIVER' END AS job_title,
           u.value AS username, '' AS password
    FROM combos c
    LEFT JOIN payroll_group g
      ON upper(rtrim(g.group_code)) = upper(rtrim(c.a_group)) AND upper(rtrim(g.division)) = upper(rtrim(c.a_division))
     AND g.expiry = 99999999 AND upper(rtrim(g.type)) = 'PR'
    LEFT JOIN worker s
      ON upper(rtrim(s.company)) = upper(rtrim(c.company)) AND upper(rtrim(s.person_key)) = upper(rtrim(c.sup_person_key))
    LEFT JOIN worker_attribute u
      ON rtrim(u.company) = rtrim(c.company) AND rtrim(u.person_key) = rtrim(c.person_key) AND u.name = 'SSO_EMAIL'
), folded AS (
    SELECT min(struct_pack(employee_id, first_name, last_name, email, hire_date, birth_date, role, country_code,
                           supervisor_id, language, cost_center, payroll_group, payroll_group_description,
                           control_group, security_group, job_title, username, password)) AS r
    FROM rows
    GROUP BY upper(rtrim(employee_id)), upper(rtrim(first_name)), upper(rtrim(last_name)), upper(rtrim(email)),
             hire_date, birth_date, upper(rtrim(role)), upper(rtrim(supervisor_id)), upper(rtrim(cost_center)),
             upper(rtrim(payroll_group)), upper(rtrim(payroll_group_description)), upper(rtrim(control_group)),
             upper(rtrim(security_group)), upper(rtrim(job_title)), upper(rtrim(username))
)
SELECT r.* FROM folded
