-- Rule countries that no lower-cased country name equals.
WITH rule_countries AS (
  SELECT DISTINCT ordinal, mode, integration, unnest(countries) AS country, skip_usage_filter
  FROM integration_rules
)
SELECT integration, country FROM rule_countries
WHERE country NOT IN (SELECT lower(name) FROM countries WHERE name IS NOT NULL)
