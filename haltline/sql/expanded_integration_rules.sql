-- Routing rules as one row per integration and country.
WITH rule_countries AS (
  SELECT DISTINCT ordinal, mode, integration, unnest(countries) AS country, skip_usage_filter
  FROM integration_rules
)
SELECT ordinal, mode, integration, country, skip_usage_filter FROM rule_countries
