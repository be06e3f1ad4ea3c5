SELECT *,
       CASE WHEN coalesce(barcode, '') = '' THEN 'missing'
            WHEN barcode13 IS NULL THEN 'malformed'
            WHEN list_sum([barcode13[i]::INTEGER * if(i % 2 = 0, 3, 1) FOR i IN range(1, 14)]) % 10 <> 0
                THEN 'bad_check_digit'
            WHEN length(barcode) < 13 THEN 'padded'
            ELSE 'valid' END AS status
FROM (
    SELECT product_id, barcode, if(regexp_full_match(barcode, '[0-9]{11,13}'), lpad(barcode, 13, '0'), NULL)
               AS barcode13
    FROM report_products
)
