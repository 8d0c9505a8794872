-- Permission report: administrators of each collection, then one row per reported object and
-- assignment with group members expanded and 'Limited Access' removed.
WITH RECURSIVE objs AS (
    SELECT * FROM securables
), roots AS (
    SELECT id, id AS root_id FROM objs WHERE parent_id IS NULL AND kind = 'Web'
), vlists AS (
    SELECT * FROM objs
    WHERE kind IN ('List', 'DocumentLibrary') AND NOT hidden
      AND lower(title) NOT IN ('theme gallery', 'workflow tasks', 'converted forms', 'solution store', 'master pages')
),
reported AS (
    SELECT id FROM roots
    UNION ALL SELECT l.id FROM vlists l JOIN roots r ON l.parent_id = r.id WHERE l.has_unique
)
, grants AS (
    SELECT o.*, a.principal_type, a.login, a.title AS principal_title, a.members,
           list_filter(a.levels, lambda x: lower(x) <> 'limited access') AS kept
    FROM objs o JOIN (SELECT DISTINCT id FROM reported) r ON r.id = o.id
    JOIN role_assignments a ON a.object_id = o.id
)
SELECT 'Site Collection' AS object, title, site_url AS url, true AS has_unique_permissions,
       coalesce(array_to_string(site_admins, ','), '') AS users, 'Site Collection Administrators' AS type,
       'Site Owner' AS permissions, 'Direct Permissions' AS granted_through
FROM objs WHERE parent_id IS NULL
UNION ALL
SELECT CASE WHEN kind = 'Web' THEN 'Site' WHEN kind IN ('List', 'DocumentLibrary') THEN 'List or Library'
            WHEN kind = 'ListItem' THEN 'List Item' ELSE kind END AS object,
       CASE WHEN kind IN ('Folder', 'File') THEN file_name ELSE title END AS title,
       CASE WHEN kind = 'Web' THEN site_url
            WHEN kind = 'ListItem' THEN (CASE WHEN suffix(site_url, site_path) THEN left(site_url, length(site_url) - length(site_path)) ELSE site_url END) || display_form || '?ID=' || CAST(item_id AS VARCHAR)
            ELSE (CASE WHEN suffix(site_url, site_path) THEN left(site_url, length(site_url) - length(site_path)) ELSE site_url END) || path END AS url,
       has_unique AS has_unique_permissions,
       CASE WHEN principal_type = 'SharePointGroup' THEN array_to_string(members, ',') ELSE principal_title END AS users,
       principal_type AS type,
       array_to_string(kept, ',') AS permissions,
       CASE WHEN principal_type = 'SharePointGroup' THEN 'SharePoint Group: ' || login ELSE 'Direct Permissions' END AS granted_through
FROM grants
WHERE len(kept) > 0 AND (principal_type <> 'SharePointGroup' OR len(members) > 0)
