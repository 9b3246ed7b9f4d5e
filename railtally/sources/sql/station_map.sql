-- Shared steps: the directory flattened, validated and merged with overrides (DuckDB dialect).
dir_stations AS (
    SELECT s.name AS station_name, s.federalState AS federal_state, s.category, s.evaNumbers AS eva_numbers
    FROM station_pages, unnest(result) AS t(s)
),
dir_codes AS (
    SELECT
        CAST(e.number AS VARCHAR) AS eva,
        station_name, federal_state,
        CASE WHEN len(e.geographicCoordinates.coordinates) >= 2 THEN e.geographicCoordinates.coordinates[1] END AS longitude,
        CASE WHEN len(e.geographicCoordinates.coordinates) >= 2 THEN e.geographicCoordinates.coordinates[2] END AS latitude,
        category,
        'StaDa' AS mapping_source
    FROM dir_stations, unnest(eva_numbers) AS u(e)
    WHERE e.number IS NOT NULL
),
dir_listed AS (SELECT eva, count(*) AS listings FROM dir_codes GROUP BY eva),
dir_map AS (
    SELECT c.* FROM dir_codes c JOIN dir_listed l USING (eva)
    WHERE l.listings = 1 AND nullif(trim(c.federal_state), '') IS NOT NULL
),
ovr AS (
    SELECT trim(eva) AS eva, trim(station_name) AS station_name, trim(federal_state) AS federal_state, trim(reason) AS reason
    FROM state_overrides
),
ovr_added AS (
    SELECT o.eva, min((o.federal_state, o.station_name, o.reason)) AS o
    FROM ovr o LEFT JOIN dir_map d USING (eva)
    WHERE coalesce(o.eva, '') <> '' AND coalesce(o.federal_state, '') <> '' AND d.eva IS NULL
    GROUP BY o.eva
),
station_map AS (
    SELECT eva, station_name, federal_state, longitude, latitude, category, mapping_source FROM dir_map
    UNION ALL
    SELECT eva, o[2], o[1], CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER),
           'manual: ' || coalesce(o[3], '')
    FROM ovr_added
)
