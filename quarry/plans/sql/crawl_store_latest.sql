-- One current row per URL: its latest successful fetch, with the number of fetches of any status.
WITH ok AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM crawl_pages WHERE status = 200 AND body IS NOT NULL
), n AS (
    SELECT url, count(*) AS fetches FROM crawl_pages GROUP BY url
)
SELECT ok.url, ok.fetch_id, ok.fetched_at, ok.content_type, ok.body, n.fetches
FROM ok JOIN n ON ok.url = n.url WHERE ok.rn = 1
