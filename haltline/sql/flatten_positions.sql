-- Every raw position as a flat row with its provider ids as a list.
SELECT id AS stop_id, defaultName AS stop_name, positionType, deleted,
       round(latitude, 6) AS latitude, round(longitude, 6) AS longitude,
       usage.bookingCountYearly AS bookingCountYearly,
       usage.searchCountYearly AS searchCountYearly,
       usage.usageFactor AS usageFactor, countryId AS country_id,
       list_transform(relatedTerminals.list, lambda x: x.element.providerId) AS provider_ids
FROM positions
