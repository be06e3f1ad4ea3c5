-- uses: export_records
WITH typed AS (
    SELECT *,
           [if(regexp_full_match(cell, '-?\d+'), cell, NULL) FOR cell IN cells] AS integers,
           [if(regexp_full_match(cell, '-?\d+(\.\d+)?'), try_cast(cell AS DOUBLE), NULL) FOR cell IN cells] AS numbers,
           [if(regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND cell >= '0001', cell, NULL)
               FOR cell IN cells]
               AS times
    FROM export_records
)
SELECT folder, file_name,
       try_cast(integers[list_position(names, 'sale_id')] AS BIGINT) AS sale_id,
       try_strptime(times[list_position(names, 'sale_date')], '%Y-%m-%d %H:%M:%S') AS sale_date,
       cells[list_position(names, 'product_id')] AS product_id,
       cells[list_position(names, 'store_name')] AS store_name,
       cells[list_position(names, 'channel')] AS channel,
       try_cast(integers[list_position(names, 'quantity')] AS INTEGER) AS quantity,
       numbers[list_position(names, 'unit_price')] AS unit_price,
       numbers[list_position(names, 'price')] AS price,
       numbers[list_position(names, 'revenue_aed')] AS revenue_aed
FROM typed
