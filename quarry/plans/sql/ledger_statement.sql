-- Every change that altered an account's ledger, with its effect and the balance after it.
WITH c AS (
    SELECT DISTINCT change_id, account, entry_id, op, changed_at, text,
           regexp_replace(amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS amount_t
    FROM ledger_changes
), adds AS (
    SELECT *, try_cast(amount_t AS DECIMAL(18,2)) AS value FROM c
    WHERE op = 'add' AND regexp_replace(text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> ''
      AND regexp_full_match(amount_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), removed AS (
    SELECT a.change_id, any_value(a.value) AS value,
           arg_min(d.change_id, (d.changed_at, d.change_id)) AS delete_id
    FROM adds a JOIN c d ON d.op = 'delete' AND d.account = a.account AND d.entry_id = a.entry_id
                        AND (d.changed_at, d.change_id) > (a.changed_at, a.change_id)
    WHERE a.value IS NOT NULL
    GROUP BY a.change_id
), effects AS (
    SELECT change_id, account, op, changed_at, value AS amount FROM adds WHERE value IS NOT NULL
    UNION ALL
    SELECT d.change_id, d.account, d.op, d.changed_at, -r.value
    FROM c d JOIN (SELECT delete_id, sum(value) AS value FROM removed GROUP BY delete_id) r ON r.delete_id = d.change_id
)
SELECT change_id, account, op, changed_at, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY account ORDER BY changed_at, change_id) AS DECIMAL(18,2)) AS balance
FROM effects
