WITH banded AS (
    SELECT listing_id, (salary_lower::BIGINT + salary_high) // 20 AS band
    FROM job_listings WHERE salary_lower::BIGINT + salary_high >= 0
)
SELECT (10 * band)::INTEGER AS band_start, concat(10 * band, '-', 10 * band + 10, 'K') AS label,
       count(listing_id) AS n
FROM (SELECT unnest(range(max(band) + 1)) AS band FROM banded)
LEFT JOIN banded USING (band)
GROUP BY band
