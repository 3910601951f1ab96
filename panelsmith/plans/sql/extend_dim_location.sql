SELECT loaded_places.location_sk, staged_places.* EXCLUDE (location_sk), 'updated' AS action
FROM loaded_places JOIN staged_places USING (iso_code)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM loaded_places ANTI JOIN staged_places USING (iso_code)
UNION ALL BY NAME
SELECT * REPLACE ((SELECT coalesce(max(location_sk), 0) FROM dw_location) + row_number() OVER (ORDER BY location_sk)
           AS location_sk),
       'inserted' AS action
FROM staged_places ANTI JOIN loaded_places USING (iso_code)
