-- How many feed clusters have each size, per integration.
WITH RECURSIVE live AS (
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
rule_countries AS (
  SELECT DISTINCT ordinal, mode, integration, unnest(countries) AS country, skip_usage_filter
  FROM integration_rules
),
permitted AS (
  SELECT DISTINCT lower(integration) AS integration, lower(service_provider) AS provider_name
  FROM integration_providers
  WHERE integration IS NOT NULL AND service_provider IS NOT NULL
),
routed AS (
  SELECT e.*, r.integration, r.mode, r.ordinal
  FROM extract AS e
  JOIN rule_countries AS r ON e.country_name = r.country AND starts_with(e.positionType, r.mode)
  JOIN permitted AS pm ON pm.integration = r.integration AND pm.provider_name = e.provider_name
),
candidates AS (
  SELECT DISTINCT stop_id, stop_name, positionType, latitude, longitude, country_name,
         bookingCountYearly, searchCountYearly, usageFactor, source_priority,
         integration, mode, ordinal
  FROM routed
),
kept AS (
  SELECT x.* FROM candidates AS x JOIN integration_rules AS r USING (integration)
  WHERE CASE WHEN coalesce(r.skip_usage_filter, false) THEN true
                 WHEN x.mode = 'train' AND x.country_name = 'switzerland'
                   THEN coalesce(x.bookingCountYearly > 0, false)
                 ELSE coalesce(x.usageFactor > 0 AND NOT isnan(x.usageFactor), false) END
),
fin AS (
  SELECT * FROM kept AS x WHERE (x.latitude IS NOT NULL AND x.longitude IS NOT NULL
       AND isfinite(x.latitude) AND isfinite(x.longitude))
),
sites AS (
  SELECT row_number() OVER (ORDER BY integration, latitude, longitude) AS sid,
         integration, latitude, longitude
  FROM (SELECT DISTINCT integration, latitude, longitude FROM fin)
),
site_pairs AS (
  SELECT sa, sb, d FROM (
    SELECT a.sid AS sa, b.sid AS sb, 2 * 6371000 * asin(sqrt(least(1.0,
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS d
    FROM sites AS a JOIN sites AS b ON a.integration = b.integration AND a.sid < b.sid)
  WHERE d < 120
),
cuts(t) AS (VALUES (120)),
lab(t, it, sid, cl) AS (
  SELECT cuts.t, 0, sites.sid, sites.sid FROM cuts, sites
  UNION ALL
  (WITH cur AS (SELECT * FROM lab),
   sz AS (SELECT t, cl, count(*) AS n FROM cur GROUP BY t, cl),
   cp AS (SELECT la.t, least(la.cl, lb.cl) AS a, greatest(la.cl, lb.cl) AS b, max(p.d) AS d, count(*) AS k
          FROM site_pairs AS p
          JOIN cur AS la ON la.sid = p.sa
          JOIN cur AS lb ON lb.sid = p.sb AND lb.t = la.t
          WHERE la.cl <> lb.cl AND p.d < la.t
          GROUP BY 1, 2, 3),
   ok AS (SELECT cp.t, cp.a, cp.b, cp.d FROM cp
          JOIN sz AS s1 ON s1.t = cp.t AND s1.cl = cp.a
          JOIN sz AS s2 ON s2.t = cp.t AND s2.cl = cp.b
          WHERE cp.k = s1.n * s2.n),
   sym AS (SELECT t, a AS c, b AS o, d FROM ok UNION ALL SELECT t, b, a, d FROM ok),
   nn AS (SELECT t, c, arg_min(o, (d, o)) AS o FROM sym GROUP BY t, c),
   mutual AS (SELECT x.t, x.c AS keep, x.o AS drop FROM nn AS x
              JOIN nn AS y ON y.t = x.t AND x.o = y.c AND y.o = x.c WHERE x.c < x.o)
   SELECT cur.t, cur.it + 1, cur.sid, coalesce(m.keep, cur.cl)
   FROM cur LEFT JOIN mutual AS m ON m.t = cur.t AND m.drop = cur.cl
   WHERE cur.t IN (SELECT t FROM mutual))
),
labels AS (
  SELECT t, sid, cl FROM lab QUALIFY it = max(it) OVER (PARTITION BY t)
),
lone AS (
  SELECT integration FROM kept GROUP BY integration HAVING count(*) = 1
),
feed AS (
  SELECT k.*, coalesce(l.cl, -1) AS cl,
         CASE WHEN k.integration IN (SELECT integration FROM lone) THEN true
              ELSE coalesce(CASE WHEN isnan(k.usageFactor) THEN NULL ELSE k.usageFactor END
                            = max(CASE WHEN isnan(k.usageFactor) THEN NULL ELSE k.usageFactor END)
                                OVER (PARTITION BY k.integration, coalesce(l.cl, -1)), false) END AS keep_flag
  FROM kept AS k
  LEFT JOIN sites AS s ON s.integration = k.integration AND s.latitude = k.latitude AND s.longitude = k.longitude
  LEFT JOIN labels AS l ON l.sid = s.sid AND l.t = 120
),
stats AS (
  SELECT integration, cl, min(stop_id) AS min_stop_id, count(*) AS size,
         max(CASE WHEN isnan(usageFactor) THEN NULL ELSE usageFactor END) AS max_usage,
         count(*) FILTER (WHERE keep_flag) AS kept_rows
  FROM feed GROUP BY integration, cl
)
SELECT integration, size AS cluster_size, count(*) AS clusters, sum(size) AS rows
FROM stats GROUP BY integration, size
