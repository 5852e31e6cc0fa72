-- Invalid numbers per text column of the price feed.
SELECT 'file_name' AS column_name, CAST(count("file_name") AS BIGINT) AS non_null_count,
       CAST(count_if("file_name" IS NOT NULL AND NOT regexp_full_match(trim("file_name", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS invalid_count,
       count("file_name") > 0 AND count_if("file_name" IS NOT NULL AND NOT regexp_full_match(trim("file_name", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS qualifies
FROM feed_raw
UNION ALL
SELECT 'sku' AS column_name, CAST(count("sku") AS BIGINT) AS non_null_count,
       CAST(count_if("sku" IS NOT NULL AND NOT regexp_full_match(trim("sku", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS invalid_count,
       count("sku") > 0 AND count_if("sku" IS NOT NULL AND NOT regexp_full_match(trim("sku", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS qualifies
FROM feed_raw
UNION ALL
SELECT 'unit_price' AS column_name, CAST(count("unit_price") AS BIGINT) AS non_null_count,
       CAST(count_if("unit_price" IS NOT NULL AND NOT regexp_full_match(trim("unit_price", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS invalid_count,
       count("unit_price") > 0 AND count_if("unit_price" IS NOT NULL AND NOT regexp_full_match(trim("unit_price", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS qualifies
FROM feed_raw
UNION ALL
SELECT 'qty' AS column_name, CAST(count("qty") AS BIGINT) AS non_null_count,
       CAST(count_if("qty" IS NOT NULL AND NOT regexp_full_match(trim("qty", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS invalid_count,
       count("qty") > 0 AND count_if("qty" IS NOT NULL AND NOT regexp_full_match(trim("qty", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS qualifies
FROM feed_raw
UNION ALL
SELECT 'pack_size' AS column_name, CAST(count("pack_size") AS BIGINT) AS non_null_count,
       CAST(count_if("pack_size" IS NOT NULL AND NOT regexp_full_match(trim("pack_size", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS invalid_count,
       count("pack_size") > 0 AND count_if("pack_size" IS NOT NULL AND NOT regexp_full_match(trim("pack_size", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS qualifies
FROM feed_raw
UNION ALL
SELECT 'valid_from' AS column_name, CAST(count("valid_from") AS BIGINT) AS non_null_count,
       CAST(count_if("valid_from" IS NOT NULL AND NOT regexp_full_match(trim("valid_from", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS invalid_count,
       count("valid_from") > 0 AND count_if("valid_from" IS NOT NULL AND NOT regexp_full_match(trim("valid_from", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS qualifies
FROM feed_raw
UNION ALL
SELECT 'currency' AS column_name, CAST(count("currency") AS BIGINT) AS non_null_count,
       CAST(count_if("currency" IS NOT NULL AND NOT regexp_full_match(trim("currency", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS invalid_count,
       count("currency") > 0 AND count_if("currency" IS NOT NULL AND NOT regexp_full_match(trim("currency", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS qualifies
FROM feed_raw
UNION ALL
SELECT 'raw_line' AS column_name, CAST(count("raw_line") AS BIGINT) AS non_null_count,
       CAST(count_if("raw_line" IS NOT NULL AND NOT regexp_full_match(trim("raw_line", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS invalid_count,
       count("raw_line") > 0 AND count_if("raw_line" IS NOT NULL AND NOT regexp_full_match(trim("raw_line", ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS qualifies
FROM feed_raw
