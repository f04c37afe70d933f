WITH points AS (
    SELECT *,
        count(geolocation_city) OVER (
            PARTITION BY geolocation_zip_code_prefix, geolocation_city) AS city_votes,
        count(geolocation_state) OVER (
            PARTITION BY geolocation_zip_code_prefix, geolocation_state) AS state_votes
    FROM geolocation
)
SELECT geolocation_zip_code_prefix,
    median(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS lat,
    median(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS lng,
    first(geolocation_city ORDER BY city_votes DESC, geolocation_city) AS city,
    first(geolocation_state ORDER BY state_votes DESC, geolocation_state) AS state
FROM points
GROUP BY ALL
