-- One row per folder strictly below the share root and each entry of its access list, in list order.
SELECT path AS folder_path, e.identity, e.access_type, e.inherited, e.inheritance_flags, e.propagation_flags
FROM (SELECT path, unnest(acl) AS e FROM folder_acl
      WHERE is_dir AND starts_with(lower(path), lower('\\fs-rpt01.corp.example\Reports\')))
