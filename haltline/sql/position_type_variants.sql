-- Station types in another letter case.
SELECT positionType, count(*) AS rows FROM positions
WHERE deleted = false AND lower(positionType) IN ('busstation', 'trainstation')
  AND positionType NOT IN ('busStation', 'trainStation')
GROUP BY positionType
