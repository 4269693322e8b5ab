-- Non-empty files below /tenants with no hidden or underscore-prefixed path component.
SELECT path, length FROM fs_entries
WHERE NOT is_dir AND starts_with(path, '/tenants/') AND length > 0
  AND NOT regexp_matches(substr(path, length('/tenants/') + 1), '(^|/)[._]')
