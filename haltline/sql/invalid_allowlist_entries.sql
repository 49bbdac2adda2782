-- Allow-list rows that yield no provider, with the reason.
SELECT partner_id, providers_list, reason FROM (
  SELECT partner_id, providers_list,
         CASE WHEN providers_list IS NULL THEN 'null'
              WHEN NOT json_valid(providers_list) THEN 'malformed'
              WHEN json_type(providers_list) <> 'ARRAY' THEN 'not_array'
              WHEN list_has_any(json_type(providers_list, '$[*]'), ['OBJECT', 'ARRAY']) THEN 'nested'
              WHEN NOT coalesce(list_contains(json_type(providers_list, '$[*]'), 'VARCHAR'), false) THEN 'empty'
         END AS reason
  FROM partner_allowlists)
WHERE reason IS NOT NULL
