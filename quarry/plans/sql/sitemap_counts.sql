-- Literal '<url>' entries in the latest successful copy of each monthly sitemap of 2011-2020.
WITH grid AS (
    SELECT 'https://www.harborledger.example/sitemaps/article-' || y || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '.xml' AS url
    FROM range(2011, 2021) t(y), range(1, 13) u(m)
), ok AS (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM crawl_pages WHERE status = 200 AND body IS NOT NULL
)
SELECT g.url, CAST((length(ok.body) - length(replace(ok.body, '<url>', ''))) / 5 AS BIGINT) AS count
FROM grid g JOIN ok ON ok.url = g.url AND ok.rn = 1
