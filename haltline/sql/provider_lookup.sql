-- Distinct provider ids with lower-cased names.
WITH provider_lookup AS (
  SELECT DISTINCT provider_id, lower(provider_name) AS provider_name FROM providers
)
SELECT * FROM provider_lookup
