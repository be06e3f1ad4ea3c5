-- uses: clean_inventory
WITH starts AS (
    SELECT *, row_number() OVER by_date AS place, count(*) OVER (PARTITION BY product_id, store_id) AS places
    FROM clean_inventory
    WINDOW by_date AS (PARTITION BY product_id, store_id ORDER BY snapshot_date)
    QUALIFY lag([reorder_point, lead_time_days]) OVER by_date IS DISTINCT FROM [reorder_point, lead_time_days]
)
SELECT product_id, store_id, snapshot_date AS valid_from, lead(snapshot_date) OVER versions AS valid_to,
       reorder_point, lead_time_days, coalesce(lead(place) OVER versions, places + 1) - place AS snapshots
FROM starts WINDOW versions AS (PARTITION BY product_id, store_id ORDER BY snapshot_date)
