-- Candidates without measurable coordinates in partner channels that need clustering.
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
rule_countries AS (
  SELECT DISTINCT ordinal, mode, integration, unnest(countries) AS country, skip_usage_filter
  FROM integration_rules
),
permitted AS (
  SELECT DISTINCT lower(integration) AS integration, lower(service_provider) AS provider_name
  FROM integration_providers
  WHERE integration IS NOT NULL AND service_provider IS NOT NULL
),
routed AS (
  SELECT e.*, r.integration, r.mode, r.ordinal
  FROM extract AS e
  JOIN rule_countries AS r ON e.country_name = r.country AND starts_with(e.positionType, r.mode)
  JOIN permitted AS pm ON pm.integration = r.integration AND pm.provider_name = e.provider_name
),
candidates AS (
  SELECT DISTINCT stop_id, stop_name, positionType, latitude, longitude, country_name,
         bookingCountYearly, searchCountYearly, usageFactor, source_priority,
         integration, mode, ordinal
  FROM routed
),
kept AS (
  SELECT x.* FROM candidates AS x JOIN integration_rules AS r USING (integration)
  WHERE CASE WHEN coalesce(r.skip_usage_filter, false) THEN true
                 WHEN x.mode = 'train' AND x.country_name = 'switzerland'
                   THEN coalesce(x.bookingCountYearly > 0, false)
                 ELSE coalesce(x.usageFactor > 0 AND NOT isnan(x.usageFactor), false) END
)
SELECT x.integration, x.stop_id, x.stop_name, x.latitude, x.longitude, x.country_name
FROM kept AS x
WHERE NOT (x.latitude IS NOT NULL AND x.longitude IS NOT NULL
       AND isfinite(x.latitude) AND isfinite(x.longitude))
  AND x.integration IN (SELECT integration FROM kept GROUP BY integration HAVING count(*) >= 2)
