-- Entries left after validating adds and applying deletes by entry id.
WITH d AS (
    SELECT DISTINCT * FROM ledger_changes
), c AS (
    SELECT d.*,
           regexp_replace(amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS amount_t,
           text IS NULL OR regexp_replace(text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' AS text_bad
    FROM d
), v AS (
    SELECT c.*,
           CASE WHEN regexp_full_match(amount_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(amount_t AS DECIMAL(18,2)) END AS value
    FROM c
), classified AS (
    SELECT v.*,
           CASE WHEN text_bad THEN 'text' WHEN value IS NULL THEN 'amount' END AS reject_reason
    FROM v
), survivors AS (
    SELECT a.* FROM classified a
    WHERE a.op = 'add' AND a.reject_reason IS NULL
      AND NOT EXISTS (SELECT 1 FROM classified x
                      WHERE x.op = 'delete' AND x.account = a.account AND x.entry_id = a.entry_id
                        AND (x.changed_at > a.changed_at OR (x.changed_at = a.changed_at AND x.change_id > a.change_id)))
)
SELECT change_id, account, entry_id, text, value AS amount, changed_at FROM survivors
