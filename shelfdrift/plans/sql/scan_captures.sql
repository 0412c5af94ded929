-- The latest usable fetch of every watched result page.
WITH fetches AS (
    SELECT *, count(*) OVER (PARTITION BY profile, source, snapshot_date, keyword, pg_no) AS attempts
    FROM (SELECT DISTINCT * FROM shop_captures)
    SEMI JOIN (SELECT source, target AS keyword FROM watchlist) USING (source, keyword)
)
SELECT DISTINCT ON (profile, source, snapshot_date, keyword, pg_no)
       profile, source, snapshot_date, keyword, pg_no, capture_id,
       date_trunc('second', captured_at + INTERVAL 6 HOUR) AS report_time,
       length(html)::INT AS html_chars, attempts
FROM fetches
WHERE html <> ''
ORDER BY captured_at DESC, capture_id DESC
