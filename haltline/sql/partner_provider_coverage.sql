-- Per partner: allowed names, known names and their provider ids.
WITH provider_lookup AS (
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
)
SELECT ps.partner_id,
       count(DISTINCT a.provider) AS allowed,
       count(DISTINCT CASE WHEN l.provider_id IS NOT NULL THEN a.provider END) AS known,
       count(DISTINCT l.provider_id) AS provider_ids
FROM (SELECT DISTINCT partner_id FROM partner_allowlists WHERE partner_id IS NOT NULL) AS ps
LEFT JOIN allowed AS a ON a.partner_id = ps.partner_id
LEFT JOIN (SELECT * FROM provider_lookup WHERE provider_name IS NOT NULL) AS l
  ON l.provider_name = a.provider
GROUP BY ps.partner_id
