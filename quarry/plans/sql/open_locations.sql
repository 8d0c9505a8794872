select l.employer, l.location_code,
  (select c.description from code_table c
   where upper(rtrim(c.type, ' ')) = 'LOC' and upper(rtrim(c.employer, ' ')) = upper(rtrim(l.employer, ' '))
     and upper(rtrim(c.code, ' ')) = upper(rtrim(l.location_code, ' '))) as location_description,
  l.address, l.address2, l.city, l.state, l.zip_code, l.county, l.activity,
  substring(l.packed, 1, 10) as start_date, substring(l.packed, 11, 10) as stop_date,
  substring(l.packed, 21, 1) as training_allowed, substring(l.packed, 22, 3) as location_type,
  substring(l.packed, 25, 1) as orientation, substring(l.packed, 26, 3) as pst_required,
  substring(l.packed, 29, 4) as simulated_phone, l.phone, l.unit, l.naics, l.sic, l.unit_code
from work_location l
where upper(rtrim(l.employer, ' ')) in ('001', '051', '044', '065') and rtrim(substring(l.packed, 11, 10), ' ') = ''
