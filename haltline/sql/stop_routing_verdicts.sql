-- Every stop record and integration of its mode, with the first rule that keeps it out.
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
permitted AS (
  SELECT DISTINCT lower(integration) AS integration, lower(service_provider) AS provider_name
  FROM integration_providers
  WHERE integration IS NOT NULL AND service_provider IS NOT NULL
),
records AS (
  SELECT e.stop_id, e.stop_name, e.positionType, e.latitude, e.longitude, e.country_name,
         e.bookingCountYearly, e.searchCountYearly, e.usageFactor, e.source_priority, r.integration,
         r.mode, r.skip_usage_filter, coalesce(list_contains(r.countries, e.country_name), false) AS in_country,
         bool_or(pm.provider_name IS NOT NULL) AS is_permitted
  FROM extract AS e
  JOIN integration_rules AS r ON starts_with(e.positionType, r.mode)
  LEFT JOIN permitted AS pm ON pm.integration = r.integration AND pm.provider_name = e.provider_name
  GROUP BY ALL
)
SELECT stop_id, stop_name, positionType, latitude, longitude, country_name, bookingCountYearly,
       searchCountYearly, usageFactor, source_priority, integration,
       CASE WHEN NOT in_country THEN 'country'
            WHEN NOT is_permitted THEN 'provider'
            WHEN coalesce(skip_usage_filter, false) THEN 'in_feed'
            WHEN mode = 'train' AND country_name = 'switzerland'
              THEN CASE WHEN bookingCountYearly > 0 THEN 'in_feed' ELSE 'usage' END
            WHEN usageFactor > 0 AND NOT isnan(usageFactor) THEN 'in_feed'
            ELSE 'usage' END AS verdict
FROM records
