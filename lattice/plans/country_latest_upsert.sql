WITH l AS (SELECT line_id, path, loaded_at, line, string_split(line, chr(9)) AS f FROM country_text),
p AS (SELECT line_id, path, line, f,
        CASE WHEN f[5] = '' THEN NULL WHEN regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[5] AS DECIMAL(10,2)) END AS surface_area,
        CASE WHEN f[6] = '' THEN NULL WHEN regexp_full_match(f[6], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(f[6], '\.0+$', '') AS INTEGER) END AS indep_year,
        CASE WHEN regexp_full_match(f[7], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[7], ' ' || chr(9)) AS BIGINT) END AS population,
        CASE WHEN f[8] = '' THEN NULL WHEN regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[8] AS DECIMAL(3,1)) END AS life_expectancy,
        CASE WHEN f[9] = '' THEN NULL WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[9] AS DECIMAL(10,2)) END AS gnp,
        CASE WHEN f[10] = '' THEN NULL WHEN regexp_full_match(f[10], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[10] AS DECIMAL(10,2)) END AS gnp_old,
        CASE WHEN f[14] = '' THEN NULL WHEN regexp_full_match(f[14], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(f[14], '\.0+$', '') AS BIGINT) END AS capital
      FROM l),
q AS (SELECT *, CASE WHEN len(f) < 15 THEN 'short' WHEN population IS NULL THEN 'bad_population'
                     WHEN (f[5] <> '' AND surface_area IS NULL) OR (f[6] <> '' AND indep_year IS NULL) OR (f[8] <> '' AND life_expectancy IS NULL)
                       OR (f[9] <> '' AND gnp IS NULL) OR (f[10] <> '' AND gnp_old IS NULL) OR (f[14] <> '' AND capital IS NULL) THEN 'bad_number' END AS reason
      FROM p),
v AS (SELECT line_id, f[1] AS code, f[2] AS name, f[3] AS continent, f[4] AS region, surface_area, indep_year,
             population, life_expectancy, gnp, gnp_old, f[11] AS local_name, f[12] AS government_form,
             nullif(f[13], '') AS head_of_state, capital, f[15] AS code2
      FROM q WHERE reason IS NULL)
SELECT code, arg_max(name, line_id) AS name, arg_max(continent, line_id) AS continent,
       arg_max(region, line_id) AS region, arg_max(population, line_id) AS population,
       arg_max(life_expectancy, line_id) AS life_expectancy, arg_max(gnp, line_id) AS gnp,
       max(line_id) AS line_id, count(*)::BIGINT AS versions
FROM v GROUP BY code
