-- uses: current_stock, pair_demand
SELECT product_id, store_id, stock_on_hand, reorder_point, lead_time_days,
       coalesce(sold / history_days, 0) AS daily_demand,
       CASE WHEN sold > 0 THEN stock_on_hand * history_days / sold END AS days_of_cover,
       stock_on_hand <= reorder_point AS at_reorder_point,
       coalesce(days_of_cover < lead_time_days, false) AS cover_below_lead,
       at_reorder_point OR cover_below_lead AS at_risk
FROM current_stock LEFT JOIN pair_demand USING (product_id, store_id)
