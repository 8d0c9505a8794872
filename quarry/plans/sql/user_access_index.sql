-- One row per user named in the full permission report, with the object and grant.
WITH RECURSIVE objs AS (
    SELECT * FROM securables
), roots AS (
    SELECT id FROM objs WHERE parent_id IS NULL AND kind = 'Web'
), vlists AS (
    SELECT * FROM objs
    WHERE kind IN ('List', 'DocumentLibrary') AND NOT hidden
      AND lower(title) NOT IN ('theme gallery', 'workflow tasks', 'converted forms', 'solution store', 'master pages')
), webs AS (
    SELECT id FROM roots
    UNION ALL
    SELECT o.id FROM objs o JOIN webs w ON o.parent_id = w.id WHERE o.kind = 'Web'
), below AS (
    SELECT l.id FROM vlists l JOIN webs w ON l.parent_id = w.id
    UNION ALL
    SELECT o.id FROM objs o JOIN below b ON o.parent_id = b.id WHERE o.kind IN ('Folder', 'File', 'ListItem')
), reported AS (
    SELECT id FROM webs UNION ALL SELECT id FROM below
), grants AS (
    SELECT o.*, a.principal_type, a.login, a.title AS principal_title, a.members,
           list_filter(a.levels, lambda x: lower(x) <> 'limited access') AS kept
    FROM objs o JOIN (SELECT DISTINCT id FROM reported) r ON r.id = o.id
    JOIN role_assignments a ON a.object_id = o.id
), report AS (
    SELECT 'Site Collection' AS object, site_url AS url, coalesce(array_to_string(site_admins, ','), '') AS users,
           'Site Owner' AS permissions, 'Direct Permissions' AS granted_through
    FROM objs WHERE parent_id IS NULL
    UNION ALL
    SELECT CASE WHEN kind = 'Web' THEN 'Site' WHEN kind IN ('List', 'DocumentLibrary') THEN 'List or Library'
                WHEN kind = 'ListItem' THEN 'List Item' ELSE kind END,
           CASE WHEN kind = 'Web' THEN site_url
                WHEN kind = 'ListItem' THEN (CASE WHEN suffix(site_url, site_path) THEN left(site_url, length(site_url) - length(site_path)) ELSE site_url END) || display_form || '?ID=' || CAST(item_id AS VARCHAR)
                ELSE (CASE WHEN suffix(site_url, site_path) THEN left(site_url, length(site_url) - length(site_path)) ELSE site_url END) || path END,
           CASE WHEN principal_type = 'SharePointGroup' THEN array_to_string(members, ',') ELSE principal_title END,
           array_to_string(kept, ','),
           CASE WHEN principal_type = 'SharePointGroup' THEN 'SharePoint Group: ' || login ELSE 'Direct Permissions' END
    FROM grants
    WHERE len(kept) > 0 AND (principal_type <> 'SharePointGroup' OR len(members) > 0)
)
SELECT DISTINCT u AS "user", object, url, permissions, granted_through
FROM report, unnest(string_split(users, ',')) AS t(u)
WHERE u <> ''
