-- needs: station_map
SELECT o.eva, o.federal_state,
    CASE WHEN coalesce(o.eva, '') = '' OR coalesce(o.federal_state, '') = '' THEN 'blank'
         WHEN NOT EXISTS (SELECT 1 FROM dir_codes d WHERE d.eva = o.eva AND nullif(trim(d.federal_state), '') IS NOT NULL) THEN 'added'
         WHEN EXISTS (SELECT 1 FROM dir_codes d WHERE d.eva = o.eva AND d.federal_state = o.federal_state) THEN 'same'
         ELSE 'conflict' END AS outcome,
    CASE WHEN coalesce(o.eva, '') <> '' AND coalesce(o.federal_state, '') <> ''
          AND NOT EXISTS (SELECT 1 FROM dir_codes d WHERE d.eva = o.eva AND nullif(trim(d.federal_state), '') IS NOT NULL)
         THEN 'manual: ' || coalesce(o.reason, '') END AS mapping_source
FROM ovr o
