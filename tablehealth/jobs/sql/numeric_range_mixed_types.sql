-- Numeric profile of the account versions: numeric columns only.
SELECT 'credit_limit' AS column_name, CAST(min("credit_limit") AS DOUBLE) AS min_value, CAST(max("credit_limit") AS DOUBLE) AS max_value, CAST(sum("credit_limit") AS DOUBLE) / count("credit_limit") AS avg_value, CAST(min("credit_limit") AS VARCHAR) AS min_exact, CAST(max("credit_limit") AS VARCHAR) AS max_exact
FROM account_master HAVING count("credit_limit") > 0
UNION ALL
SELECT 'risk_score' AS column_name, CAST(min("risk_score") AS DOUBLE) AS min_value, CAST(max("risk_score") AS DOUBLE) AS max_value, avg(CAST("risk_score" AS DOUBLE)) AS avg_value, CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM account_master HAVING count("risk_score") > 0
