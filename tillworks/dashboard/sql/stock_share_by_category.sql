-- uses: stock_by_category
SELECT category, on_hand_units,
       if(on_hand_units < 0, NULL, on_hand_units / nullif(sum(greatest(on_hand_units, 0)) OVER (), 0)) AS unit_share,
       sort_no
FROM stock_by_category
