-- The latest version of each account at two dates, compared column by column.
WITH versions AS (
    SELECT DISTINCT d.day, a.* FROM account_master a
    JOIN (VALUES (DATE '2026-08-31'), (DATE '2026-10-31')) d(day) ON a.valid_from <= d.day
), latest AS (
    SELECT * FROM versions v QUALIFY version = max(version) OVER (PARTITION BY day, account_id)
), states AS (
    SELECT day, account_id AS id, count(*) AS n, first(latest) AS s FROM latest GROUP BY 1, 2
), both_states AS (
    SELECT id, o.n AS old_n, n.n AS new_n,
           list_filter([CASE WHEN o.s.account_id IS DISTINCT FROM n.s.account_id THEN 'account_id' END, CASE WHEN o.s.version IS DISTINCT FROM n.s.version THEN 'version' END, CASE WHEN o.s.account_code IS DISTINCT FROM n.s.account_code THEN 'account_code' END, CASE WHEN o.s.holder_name IS DISTINCT FROM n.s.holder_name THEN 'holder_name' END, CASE WHEN o.s.email IS DISTINCT FROM n.s.email THEN 'email' END, CASE WHEN o.s.country IS DISTINCT FROM n.s.country THEN 'country' END, CASE WHEN o.s.segment IS DISTINCT FROM n.s.segment THEN 'segment' END, CASE WHEN o.s.opened_on IS DISTINCT FROM n.s.opened_on THEN 'opened_on' END, CASE WHEN o.s.credit_limit IS DISTINCT FROM n.s.credit_limit THEN 'credit_limit' END, CASE WHEN o.s.risk_score IS DISTINCT FROM n.s.risk_score THEN 'risk_score' END, CASE WHEN o.s.is_current IS DISTINCT FROM n.s.is_current THEN 'is_current' END, CASE WHEN o.s.is_active IS DISTINCT FROM n.s.is_active THEN 'is_active' END, CASE WHEN o.s.valid_from IS DISTINCT FROM n.s.valid_from THEN 'valid_from' END, CASE WHEN o.s.updated_on IS DISTINCT FROM n.s.updated_on THEN 'updated_on' END], lambda x: x IS NOT NULL) AS differing
    FROM (SELECT * FROM states WHERE day = DATE '2026-08-31') o
    FULL JOIN (SELECT * FROM states WHERE day = DATE '2026-10-31') n USING (id)
), changes AS (
    SELECT id, differing,
           CASE WHEN old_n > 1 OR new_n > 1 THEN 'ambiguous'
                WHEN old_n IS NULL THEN 'added'
                WHEN len(differing) > 0 THEN 'changed' END AS change
    FROM both_states
)
SELECT id AS account_id, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
FROM changes WHERE change IS NOT NULL
