WITH versions AS (
    SELECT * FROM (SELECT DISTINCT * FROM account_master)
    QUALIFY count(*) OVER (PARTITION BY account_id, version) = 1
), periods AS (
    SELECT v.*, (
        SELECT min(g.valid_from) FROM versions g WHERE g.account_id = v.account_id AND g.version > v.version
    ) AS next_from
    FROM versions v
)
SELECT account_id, version, account_code, holder_name, email, country, segment, opened_on, credit_limit, risk_score,
    next_from IS NULL AS is_current, is_active, valid_from, updated_on, next_from - 1 AS valid_to
FROM periods
WHERE next_from IS NULL OR next_from > valid_from
