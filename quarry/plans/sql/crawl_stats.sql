-- Per host: fetches, fetches by status class and characters of stored bodies.
SELECT lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]*)', 1)) AS host,
       count(*) AS fetches,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status >= 300 AND status < 400) AS redirects,
       count(*) FILTER (WHERE status >= 400 AND status < 500) AS client_errors,
       count(*) FILTER (WHERE status >= 500) AS server_errors,
       CAST(coalesce(sum(length(body)), 0) AS BIGINT) AS body_chars
FROM crawl_pages
GROUP BY 1
