-- Is account_id unique among the versions flagged current?
WITH k AS (SELECT count(*) AS n FROM account_master WHERE is_current GROUP BY account_id)
SELECT CASE WHEN count_if(n > 1) > 0 THEN 'Failed' ELSE 'Passed' END AS status,
       CAST(count_if(n > 1) AS BIGINT) AS duplicate_key_count,
       CAST(coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS rows_in_duplicate_keys
FROM k
