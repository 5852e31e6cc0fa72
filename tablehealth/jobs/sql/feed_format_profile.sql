-- Formats of the text columns of the price feed.
WITH cells AS (
    UNPIVOT (SELECT file_name, sku, unit_price, qty, pack_size, valid_from, currency, raw_line FROM feed_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE value
), shaped AS (
    SELECT column_name, value,
           regexp_replace(regexp_replace(regexp_replace(value, '\p{Lu}+', 'A', 'g'), '[^\P{L}\p{Lu}]+', 'a', 'g'), '[0-9]+', '9', 'g') AS format
    FROM cells
)
SELECT column_name, format, count(*) AS row_count,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_pct, min(value) AS example
FROM shaped GROUP BY column_name, format
