-- Accounts reachable from each other through shared e-mail addresses.
WITH RECURSIVE mails AS (
    SELECT DISTINCT account_id, lower(trim(email)) AS email FROM account_master WHERE trim(email) <> ''
), links AS (
    SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM mails a JOIN mails b USING (email)
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS account_id, min(b) AS group_id, count(*) AS group_size
FROM reached GROUP BY a HAVING count(*) > 1
