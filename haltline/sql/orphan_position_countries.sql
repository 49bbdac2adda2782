-- Country ids of live stations that no named country row matches.
WITH live AS (
  SELECT * FROM positions
  WHERE deleted = false AND positionType IN ('busStation', 'trainStation')
)
SELECT countryId AS country_id, count(DISTINCT id) AS stops, count(*) AS rows
FROM live
WHERE countryId IS NULL OR countryId NOT IN (SELECT id FROM countries WHERE name IS NOT NULL)
GROUP BY countryId
