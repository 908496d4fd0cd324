WITH f AS (SELECT path, loaded_at FROM city_text UNION ALL SELECT path, loaded_at FROM edge_text),
pf AS (SELECT path, max(loaded_at) AS loaded_at, count(*) AS n_lines FROM f GROUP BY path),
d AS (SELECT path, CAST(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_date,
             loaded_at, n_lines FROM pf)
SELECT path, file_date, loaded_at,
       (CAST(timezone('UTC', loaded_at) AS DATE) - file_date)::INTEGER AS days_late, n_lines::BIGINT AS n_lines
FROM d WHERE (CAST(timezone('UTC', loaded_at) AS DATE) - file_date) >= 2
