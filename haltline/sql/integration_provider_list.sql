-- The permission list with both names lower-cased, repeats kept.
SELECT lower(integration) AS integration, lower(service_provider) AS service_provider
FROM integration_providers
