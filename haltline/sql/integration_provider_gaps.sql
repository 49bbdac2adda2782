-- Permission entries that can never let a stop through.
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
)
SELECT integration, service_provider, reason FROM (
  SELECT e.integration, e.service_provider,
         CASE WHEN e.integration IS NULL
                OR e.integration NOT IN (SELECT integration FROM integration_rules) THEN 'unknown_integration'
              WHEN e.service_provider IS NULL
                OR e.service_provider NOT IN (SELECT provider_name FROM provider_lookup
                                              WHERE provider_name IS NOT NULL) THEN 'unknown_provider'
              WHEN e.service_provider NOT IN (SELECT provider FROM allowed) THEN 'not_allowed'
         END AS reason
  FROM (SELECT DISTINCT lower(integration) AS integration, lower(service_provider) AS service_provider
        FROM integration_providers) AS e)
WHERE reason IS NOT NULL
