-- Landing and raw files older than a week that a newer one of their family replaces.
WITH named AS (
    SELECT *, coalesce(nullif(regexp_extract(file_name, '(?s)^(.+)\.[^.]+$', 1), ''), file_name) AS stem,
        coalesce(nullif(regexp_extract(stem, '(?s)^(.+?)_\d{8}', 1), ''), stem) AS family
    FROM lake_files WHERE lake_zone IN ('landing', 'raw')
)
SELECT file_id, account_id, lake_zone, file_name, family,
    floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(modified_at)) / 86400e6)::BIGINT AS days_old,
    first(file_id) OVER (PARTITION BY account_id, lake_zone, family ORDER BY modified_at DESC, file_id DESC)
        AS kept_file_id,
    stem || ' [ARCHIVED ON 2025-07-01_000000]' || substr(file_name, length(stem) + 1) AS archive_name
FROM named
QUALIFY file_id <> kept_file_id AND days_old > 7
