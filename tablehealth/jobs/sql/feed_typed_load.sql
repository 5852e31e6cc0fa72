WITH lines AS (
    SELECT *, trim(unit_price, ' ' || chr(9)) AS p, trim(qty, ' ' || chr(9)) AS q,
        trim(pack_size, ' ' || chr(9)) AS s, trim(valid_from, ' ' || chr(9)) AS d
    FROM feed_raw
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_on DESC) = 1
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(p, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(ltrim(p, '+') AS DOUBLE)) THEN TRY_CAST(ltrim(p, '+') AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(ltrim(q, '+') AS BIGINT) END AS quantity,
        CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(ltrim(s, '+') AS BIGINT) END AS pack,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE)
            WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS start
    FROM lines
)
SELECT file_name, line_no, sku, price AS unit_price, quantity AS qty, pack AS pack_size, start AS valid_from, currency,
    received_on, raw_line,
    list_filter([
        CASE WHEN p IS NOT NULL AND price IS NULL THEN 'unit_price' END,
        CASE WHEN q IS NOT NULL AND quantity IS NULL THEN 'qty' END,
        CASE WHEN s IS NOT NULL AND pack IS NULL THEN 'pack_size' END,
        CASE WHEN d IS NOT NULL AND start IS NULL THEN 'valid_from' END
    ], lambda c: c IS NOT NULL) AS unreadable
FROM typed
