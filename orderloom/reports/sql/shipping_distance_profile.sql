-- uses: delivered_orders geolocation_clean
WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(lat) AS lat, radians(lng) AS lng
    FROM geolocation_clean
    WHERE isfinite(lat) AND isfinite(lng)
), shipped AS (
    SELECT i.freight_value, is_late,
        sqrt(pow(cos(a.lat) * cos(a.lng) - cos(b.lat) * cos(b.lng), 2)
            + pow(cos(a.lat) * sin(a.lng) - cos(b.lat) * sin(b.lng), 2)
            + pow(sin(a.lat) - sin(b.lat), 2)) AS chord,
        2 * 6371 * asin(if(chord > 2, 2, chord) / 2) AS km
    FROM order_items i
    JOIN delivered_orders USING (order_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN places a ON a.prefix = seller_zip_code_prefix
    LEFT JOIN places b ON b.prefix = customer_zip_code_prefix
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS num_items, avg(km) AS avg_distance_km,
    avg(freight_value) AS avg_freight, avg(100 * is_late::INT) AS late_pct
FROM shipped
GROUP BY ALL
