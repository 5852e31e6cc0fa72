-- Numeric range of the price-feed text columns holding only numbers.
SELECT 'sku' AS column_name, min(CASE WHEN regexp_full_match(trim("sku", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("sku", ' 	') AS DOUBLE) END) AS min_value, max(CASE WHEN regexp_full_match(trim("sku", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("sku", ' 	') AS DOUBLE) END) AS max_value,
       avg(CASE WHEN regexp_full_match(trim("sku", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("sku", ' 	') AS DOUBLE) END) AS avg_value, CAST(count("sku") AS BIGINT) AS value_count
FROM feed_raw
HAVING count("sku") > 0 AND count_if("sku" IS NOT NULL AND NOT regexp_full_match(trim("sku", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0
UNION ALL
SELECT 'unit_price' AS column_name, min(CASE WHEN regexp_full_match(trim("unit_price", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("unit_price", ' 	') AS DOUBLE) END) AS min_value, max(CASE WHEN regexp_full_match(trim("unit_price", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("unit_price", ' 	') AS DOUBLE) END) AS max_value,
       avg(CASE WHEN regexp_full_match(trim("unit_price", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("unit_price", ' 	') AS DOUBLE) END) AS avg_value, CAST(count("unit_price") AS BIGINT) AS value_count
FROM feed_raw
HAVING count("unit_price") > 0 AND count_if("unit_price" IS NOT NULL AND NOT regexp_full_match(trim("unit_price", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0
UNION ALL
SELECT 'qty' AS column_name, min(CASE WHEN regexp_full_match(trim("qty", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("qty", ' 	') AS DOUBLE) END) AS min_value, max(CASE WHEN regexp_full_match(trim("qty", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("qty", ' 	') AS DOUBLE) END) AS max_value,
       avg(CASE WHEN regexp_full_match(trim("qty", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("qty", ' 	') AS DOUBLE) END) AS avg_value, CAST(count("qty") AS BIGINT) AS value_count
FROM feed_raw
HAVING count("qty") > 0 AND count_if("qty" IS NOT NULL AND NOT regexp_full_match(trim("qty", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0
UNION ALL
SELECT 'pack_size' AS column_name, min(CASE WHEN regexp_full_match(trim("pack_size", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("pack_size", ' 	') AS DOUBLE) END) AS min_value, max(CASE WHEN regexp_full_match(trim("pack_size", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("pack_size", ' 	') AS DOUBLE) END) AS max_value,
       avg(CASE WHEN regexp_full_match(trim("pack_size", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("pack_size", ' 	') AS DOUBLE) END) AS avg_value, CAST(count("pack_size") AS BIGINT) AS value_count
FROM feed_raw
HAVING count("pack_size") > 0 AND count_if("pack_size" IS NOT NULL AND NOT regexp_full_match(trim("pack_size", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0
UNION ALL
SELECT 'valid_from' AS column_name, min(CASE WHEN regexp_full_match(trim("valid_from", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("valid_from", ' 	') AS DOUBLE) END) AS min_value, max(CASE WHEN regexp_full_match(trim("valid_from", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("valid_from", ' 	') AS DOUBLE) END) AS max_value,
       avg(CASE WHEN regexp_full_match(trim("valid_from", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("valid_from", ' 	') AS DOUBLE) END) AS avg_value, CAST(count("valid_from") AS BIGINT) AS value_count
FROM feed_raw
HAVING count("valid_from") > 0 AND count_if("valid_from" IS NOT NULL AND NOT regexp_full_match(trim("valid_from", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0
UNION ALL
SELECT 'currency' AS column_name, min(CASE WHEN regexp_full_match(trim("currency", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("currency", ' 	') AS DOUBLE) END) AS min_value, max(CASE WHEN regexp_full_match(trim("currency", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("currency", ' 	') AS DOUBLE) END) AS max_value,
       avg(CASE WHEN regexp_full_match(trim("currency", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("currency", ' 	') AS DOUBLE) END) AS avg_value, CAST(count("currency") AS BIGINT) AS value_count
FROM feed_raw
HAVING count("currency") > 0 AND count_if("currency" IS NOT NULL AND NOT regexp_full_match(trim("currency", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0
UNION ALL
SELECT 'raw_line' AS column_name, min(CASE WHEN regexp_full_match(trim("raw_line", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("raw_line", ' 	') AS DOUBLE) END) AS min_value, max(CASE WHEN regexp_full_match(trim("raw_line", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("raw_line", ' 	') AS DOUBLE) END) AS max_value,
       avg(CASE WHEN regexp_full_match(trim("raw_line", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("raw_line", ' 	') AS DOUBLE) END) AS avg_value, CAST(count("raw_line") AS BIGINT) AS value_count
FROM feed_raw
HAVING count("raw_line") > 0 AND count_if("raw_line" IS NOT NULL AND NOT regexp_full_match(trim("raw_line", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0
