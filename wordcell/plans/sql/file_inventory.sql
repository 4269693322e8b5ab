-- Files below /tenants with their sizes.
SELECT path, length FROM fs_entries WHERE NOT is_dir AND starts_with(path, '/tenants/')
