-- The extract for every partner, tagged with partner_id.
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
  SELECT partner_id, providers_list AS s FROM partner_allowlists
  WHERE partner_id IS NOT NULL AND providers_list IS NOT NULL
    AND json_valid(providers_list) AND json_type(providers_list) = 'ARRAY'
    AND NOT list_has_any(json_type(providers_list, '$[*]'), ['OBJECT', 'ARRAY'])
),
allow_elements AS (
  SELECT partner_id, unnest(json_extract_string(s, '$[*]')) AS v, unnest(json_type(s, '$[*]')) AS k
  FROM allow_valid
),
allowed AS (
  SELECT DISTINCT partner_id, lower(v) AS provider FROM allow_elements WHERE k = 'VARCHAR'
),
countries_l AS (
  SELECT id AS country_id, lower(name) AS country_name FROM countries
)
SELECT DISTINCT a.partner_id, t.stop_id, t.stop_name, p.provider_name, t.positionType, t.latitude,
       t.longitude, c.country_name, t.bookingCountYearly, t.searchCountYearly,
       t.usageFactor, t.source_priority
FROM terminal_rows AS t
JOIN provider_lookup AS p ON t.provider_id = p.provider_id
JOIN allowed AS a ON a.provider = p.provider_name
LEFT JOIN countries_l AS c ON t.country_id = c.country_id
