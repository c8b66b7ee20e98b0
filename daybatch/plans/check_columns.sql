-- Required columns of staged_totals with their types.
WITH req(column_name, want, pos) AS (VALUES ('category', 'string', 1), ('cnt', 'bigint', 2), ('total', 'double', 3), ('run_date', 'string', 4)),
c AS (
    SELECT column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS actual_type
    FROM information_schema.columns WHERE table_name = 'staged_totals'
)
SELECT r.column_name, c.column_name IS NOT NULL AS present, c.actual_type, coalesce(c.actual_type = r.want, FALSE) AS type_ok
FROM req r LEFT JOIN c ON c.column_name = r.column_name
