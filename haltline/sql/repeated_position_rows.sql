-- Raw position rows repeated with every column equal.
SELECT id, positionType, updatedAt, count(*) AS copies
FROM positions
GROUP BY id, defaultName, latitude, longitude, usage, countryId, positionType, relatedTerminals, deleted, updatedAt
HAVING count(*) >= 2
