with recursive
live as (select update_id, title from update_catalogue where not coalesce(expired, false) and not coalesce(declined, false)),
links as (select c.update_id as newer, c.supersedes as older from update_catalogue c
          where c.supersedes in (select update_id from update_catalogue)),
walk as (
  select newer as start, older as node, 1 as steps, [older] as met from links where newer in (select update_id from live)
  union all
  select w.start, l.older, w.steps + 1, list_append(w.met, l.older)
  from walk w join links l on l.newer = w.node where not list_contains(w.met, l.older)),
final as (select * from live where update_id not in (select node from walk where start <> node))
select w.node as update_id, w.start as replacement_id, f.title, cast(min(w.steps) as integer) as steps
from walk w join final f on f.update_id = w.start where w.start <> w.node group by all
