SELECT *, (row_number() OVER (ORDER BY on_hand_units DESC, category))::INTEGER AS sort_no
FROM (
    SELECT category, coalesce(sum(on_hand_units), 0)::BIGINT AS on_hand_units
    FROM report_inventory WHERE category IS NOT NULL GROUP BY category
)
