-- Where each raw position leaves the extract, counted per reason.
WITH provider_lookup AS (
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
allowed_ids AS (
  SELECT DISTINCT provider_id FROM provider_lookup WHERE provider_name IN (SELECT provider FROM allowed)
),
numbered AS (
  SELECT row_number() OVER () AS rid, * FROM positions
),
with_provider AS (
  SELECT DISTINCT n.rid FROM numbered AS n, unnest(n.relatedTerminals.list) AS t(e)
  WHERE t.e.element.providerId IN (SELECT provider_id FROM allowed_ids)
)
SELECT reason, count(*) AS rows, count(DISTINCT id) AS ids FROM (
  SELECT p.id,
         CASE WHEN p.deleted IS NULL OR p.deleted THEN 'deleted'
              WHEN p.positionType IS NULL OR p.positionType NOT IN ('busStation', 'trainStation') THEN 'type'
              WHEN NOT coalesce(list_bool_or(list_transform(p.relatedTerminals.list, lambda x: x.element IS NOT NULL)), false)
                THEN 'no_terminals'
              WHEN p.rid NOT IN (SELECT rid FROM with_provider) THEN 'provider'
              WHEN p.countryId IS NULL
                OR p.countryId NOT IN (SELECT id FROM countries WHERE name IS NOT NULL) THEN 'country'
              ELSE 'kept' END AS reason
  FROM numbered AS p)
GROUP BY reason
