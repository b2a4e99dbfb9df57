SELECT route, count(listing_id) AS n, min(listing_id) AS first_id, max(listing_id) AS last_id
FROM (VALUES (0), (1), (2)) AS routes(route)
LEFT JOIN job_listings
    ON route = CASE WHEN education IN ('博士', '硕士') THEN 0 WHEN education = '本科' THEN 1 ELSE 2 END
GROUP BY route
