SELECT (row_number() OVER (ORDER BY store_name, product_id, category, on_hand_units))::INTEGER AS sort_no, *
FROM report_inventory QUALIFY sort_no <= 30
