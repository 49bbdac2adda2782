-- Provider ids with several lower-cased names.
SELECT provider_id, count(DISTINCT lower(provider_name)) AS names, min(lower(provider_name)) AS first_name
FROM providers WHERE provider_name IS NOT NULL
GROUP BY provider_id HAVING count(DISTINCT lower(provider_name)) >= 2
