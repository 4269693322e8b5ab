-- Files and bytes below every directory at or below /tenants.
WITH dirs AS (SELECT path AS dir FROM fs_entries WHERE is_dir AND (path = '/tenants' OR starts_with(path, '/tenants/'))),
f AS (SELECT path, length FROM fs_entries WHERE NOT is_dir)
SELECT d.dir, count(f.path)::BIGINT AS files, coalesce(sum(f.length), 0)::BIGINT AS bytes
FROM dirs d LEFT JOIN f ON starts_with(f.path, d.dir || '/')
GROUP BY d.dir
