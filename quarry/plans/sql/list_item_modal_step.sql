-- Most frequent step between consecutive list item numbers; ties go to the earliest first occurrence.
WITH s AS (
    SELECT parent_id AS list_id, item_id, id,
           lead(item_id) OVER (PARTITION BY parent_id ORDER BY item_id, id) - item_id AS step
    FROM securables WHERE kind = 'ListItem' AND item_id IS NOT NULL
), c AS (
    SELECT list_id, step, count(*) AS n, min((item_id, id)) AS first FROM s WHERE step IS NOT NULL GROUP BY ALL
)
SELECT list_id, arg_min(step, (-n, first)) AS step FROM c GROUP BY list_id
