-- First missing list item number where consecutive numbers stop following the modal step.
WITH s AS (
    SELECT parent_id AS list_id, item_id, id,
           lead(item_id) OVER (PARTITION BY parent_id ORDER BY item_id, id) - item_id AS step
    FROM securables WHERE kind = 'ListItem' AND item_id IS NOT NULL
), c AS (
    SELECT list_id, step, count(*) AS n, min((item_id, id)) AS first FROM s WHERE step IS NOT NULL GROUP BY ALL
), m AS (
    SELECT list_id, arg_min(step, (-n, first)) AS mode FROM c GROUP BY list_id
)
SELECT s.list_id, m.mode AS step, arg_min(s.item_id, (s.item_id, s.id)) + m.mode AS missing
FROM s JOIN m ON s.list_id = m.list_id
WHERE s.step IS NOT NULL AND s.step <> m.mode
GROUP BY s.list_id, m.mode
