-- Brute-force train and bus stop pairs under 120 m apart.
WITH live AS (
  SELECT * FROM positions
  WHERE deleted = false AND positionType IN ('busStation', 'trainStation')
),
terminal_rows AS (
  SELECT l.id AS stop_id, l.defaultName AS stop_name,
         round(l.latitude, 6) AS latitude, round(l.longitude, 6) AS longitude,
         l.usage.bookingCountYearly AS bookingCountYearly,
         l.usage.searchCountYearly AS searchCountYearly,
         l.usage.usageFactor AS usageFactor,
         l.countryId AS country_id, lower(l.positionType) AS positionType,
         t.e.element.providerId AS provider_id, CAST(2 AS BIGINT) AS source_priority
  FROM live AS l, unnest(l.relatedTerminals.list) AS t(e)
),
provider_lookup AS (
  SELECT DISTINCT provider_id, lower(provider_name) AS provider_name FROM providers
),
allow_valid AS (
  SELECT providers_list AS s FROM partner_allowlists
  WHERE partner_id = 'partner_a' AND providers_list IS NOT NULL
    AND json_valid(providers_list) AND json_type(providers_list) = 'ARRAY'
    AND NOT list_has_any(json_type(providers_list, '$[*]'), ['OBJECT', 'ARRAY'])
),
allow_elements AS (
  SELECT unnest(json_extract_string(s, '$[*]')) AS v, unnest(json_type(s, '$[*]')) AS k
  FROM allow_valid
),
allowed AS (
  SELECT DISTINCT lower(v) AS provider FROM allow_elements WHERE k = 'VARCHAR'
),
countries_l AS (
  SELECT id AS country_id, lower(name) AS country_name FROM countries
),
extract AS (
  SELECT DISTINCT t.stop_id, t.stop_name, p.provider_name, t.positionType, t.latitude,
         t.longitude, c.country_name, t.bookingCountYearly, t.searchCountYearly,
         t.usageFactor, t.source_priority
  FROM terminal_rows AS t
  JOIN provider_lookup AS p ON t.provider_id = p.provider_id
  LEFT JOIN countries_l AS c ON t.country_id = c.country_id
  WHERE p.provider_name IN (SELECT provider FROM allowed)
),
pts AS (
  SELECT DISTINCT stop_id, latitude, longitude,
         CASE WHEN starts_with(positionType, 'train') THEN 'train'
              WHEN starts_with(positionType, 'bus') THEN 'bus' END AS kind
  FROM extract AS x WHERE (x.latitude IS NOT NULL AND x.longitude IS NOT NULL
       AND isfinite(x.latitude) AND isfinite(x.longitude))
)
SELECT train_stop_id, bus_stop_id, min(d) AS distance_m FROM (
  SELECT a.stop_id AS train_stop_id, b.stop_id AS bus_stop_id, 2 * 6371000 * asin(sqrt(least(1.0,
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS d
  FROM pts AS a JOIN pts AS b ON a.kind = 'train' AND b.kind = 'bus')
WHERE d < 120
GROUP BY train_stop_id, bus_stop_id
