-- Every health-check configuration checked against the schema of the table it names.
WITH s AS (SELECT * FROM check_specs),
names AS (
  SELECT spec_id, table_name, k.name AS name, k.pos AS pos
  FROM s, (SELECT unnest(key_columns) AS name, generate_subscripts(key_columns, 1) AS pos) AS k
  UNION ALL SELECT spec_id, table_name, lud_column, 100000 FROM s WHERE lud_column IS NOT NULL
  UNION ALL SELECT spec_id, table_name, scope_column, 100001 FROM s WHERE scope_column IS NOT NULL),
cols AS (SELECT table_name, lower(column_name) AS col FROM information_schema.columns),
found AS (SELECT DISTINCT table_name FROM information_schema.tables),
unresolved AS (
  SELECT spec_id, list(name ORDER BY pos) AS names
  FROM names
  WHERE NOT EXISTS (SELECT 1 FROM cols WHERE cols.table_name = names.table_name AND cols.col = lower(names.name))
  GROUP BY spec_id)
SELECT s.spec_id, s.table_name,
       s.table_name IN (SELECT table_name FROM found) AS table_found,
       coalesce(u.names, CAST([] AS VARCHAR[])) AS unresolved_columns,
       len(s.key_columns) = 0 AS no_keys,
       s.scope_values IS NOT NULL AND len(s.scope_values) = 0 AS empty_scope,
       CASE WHEN s.table_name IN (SELECT table_name FROM found) AND u.names IS NULL
                 AND NOT (s.scope_values IS NOT NULL AND len(s.scope_values) = 0)
            THEN 'ok' ELSE 'invalid' END AS status
FROM s LEFT JOIN unresolved AS u USING (spec_id)
