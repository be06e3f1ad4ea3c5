SELECT *, (row_number() OVER (ORDER BY on_hand_units DESC, store_name))::INTEGER AS sort_no
FROM (
    SELECT store_name, coalesce(sum(on_hand_units), 0)::BIGINT AS on_hand_units
    FROM report_inventory WHERE store_name IS NOT NULL GROUP BY store_name
)
