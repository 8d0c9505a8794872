-- People whom only one system knows, and people for whom the systems hold different values.
WITH hr AS (
    SELECT upper(rtrim(employer, ' ')) AS employer, upper(rtrim(emp_no, ' ')) AS emp_no, bool_or(term_code = 0) AS active
    FROM employee GROUP BY 1, 2
), w AS (
    SELECT '0' || upper(rtrim(company, ' ')) AS employer, upper(rtrim(emp_no, ' ')) AS emp_no, first_name, last_name,
           upper(rtrim(person_key, ' ')) AS person, upper(rtrim(sup_person_key, ' ')) AS chief
    FROM worker
), pay AS (
    SELECT DISTINCT employer, emp_no FROM w
), stated AS (
    SELECT 'hr' AS system, upper(rtrim(employer, ' ')) AS employer, upper(rtrim(emp_no, ' ')) AS emp_no,
           unnest(['first_name', 'last_name']) AS field, unnest([first_name, last_name]) AS value FROM employee
    UNION ALL
    SELECT 'hr', upper(rtrim(employer, ' ')), upper(rtrim(emp_no, ' ')), 'supervisor',
           rtrim(sup_employer, ' ') || '/' || sup_emp_no FROM supervisor_link
    UNION ALL
    SELECT 'payroll', employer, emp_no, unnest(['first_name', 'last_name']), unnest([first_name, last_name]) FROM w
    UNION ALL
    SELECT 'payroll', a.employer, a.emp_no, 'supervisor', b.employer || '/' || b.emp_no
    FROM w a JOIN w b ON a.employer = b.employer AND a.chief = b.person
), cleaned AS (
    SELECT DISTINCT system, employer, emp_no, field, upper(rtrim(value, ' ')) AS value FROM stated WHERE rtrim(value, ' ') <> ''
), lists AS (
    SELECT p.employer, p.emp_no, f.field,
           coalesce(list(c.value ORDER BY c.value) FILTER (c.system = 'hr'), []) AS hr,
           coalesce(list(c.value ORDER BY c.value) FILTER (c.system = 'payroll'), []) AS payroll
    FROM hr p JOIN pay USING (employer, emp_no) CROSS JOIN (SELECT unnest(['first_name', 'last_name', 'supervisor']) AS field) f
    LEFT JOIN cleaned c ON c.employer = p.employer AND c.emp_no = p.emp_no AND c.field = f.field
    WHERE p.active
    GROUP BY 1, 2, 3
)
SELECT employer, emp_no, field, hr, payroll FROM lists WHERE hr <> payroll
UNION ALL
SELECT employer, emp_no, 'record', [], NULL FROM hr ANTI JOIN pay USING (employer, emp_no) WHERE active
UNION ALL
SELECT employer, emp_no, 'record', NULL, [] FROM pay ANTI JOIN hr USING (employer, emp_no)
