SELECT *, snapshot_date || '/' || entity || '.json' AS object_key
FROM (SELECT *, unnest(['deals', 'games', 'stores']) AS entity FROM ${snapshot_discovery})
