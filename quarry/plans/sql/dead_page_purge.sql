-- URLs whose latest fetch is a 404 lose every fetch: counts found, removed and kept.
WITH last AS (
    SELECT url, arg_max(status, (fetched_at, fetch_id)) AS status, count(*) AS n FROM crawl_pages GROUP BY url
)
SELECT count(*) FILTER (WHERE status = 404) AS found,
       coalesce(sum(n) FILTER (WHERE status = 404), 0) AS removed,
       coalesce(sum(n) FILTER (WHERE status <> 404), 0) AS kept
FROM last
