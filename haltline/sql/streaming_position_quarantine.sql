-- Live station rows with unusable coordinates or country, with the reason.
SELECT id, latitude, longitude, countryId, reason FROM (
  SELECT id, latitude, longitude, countryId,
         CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'no_coordinates'
              WHEN NOT isfinite(latitude) OR NOT isfinite(longitude)
                OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
              WHEN latitude = 0 AND longitude = 0 THEN 'placeholder'
              WHEN countryId IS NULL THEN 'no_country'
         END AS reason
  FROM positions
  WHERE deleted = false AND positionType IN ('busStation', 'trainStation'))
WHERE reason IS NOT NULL
