-- Each payroll worker's directory username (the job fails when a worker has more than one).
SELECT w.company, w.person_key, a.value AS username
FROM worker w
LEFT JOIN worker_attribute a
  ON rtrim(a.company) = rtrim(w.company) AND rtrim(a.person_key) = rtrim(w.person_key) AND a.name = 'SSO_EMAIL'
