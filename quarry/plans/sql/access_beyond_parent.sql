-- Levels that someone holds on a uniquely permissioned object but not on its parent.
WITH named AS (
    SELECT object_id, levels, unnest(CASE WHEN principal_type = 'SharePointGroup' THEN members ELSE [title] END) AS user
    FROM role_assignments
), held AS (
    SELECT DISTINCT object_id, user, level
    FROM (SELECT object_id, user, unnest(levels) AS level FROM named)
    WHERE user <> '' AND level <> '' AND lower(level) <> 'limited access'
)
SELECT s.id AS object_id, s.kind, s.path, h.user, list(DISTINCT h.level ORDER BY h.level) AS levels
FROM securables s JOIN held h ON h.object_id = s.id
WHERE s.has_unique AND s.parent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM held p WHERE p.object_id = s.parent_id AND p.user = h.user AND p.level = h.level)
GROUP BY ALL
