-- uses: stock_risk, pair_demand
SELECT store_id, category, count(*) AS pairs,
       count(*) FILTER (at_reorder_point AND NOT cover_below_lead) AS only_at_reorder_point,
       count(*) FILTER (cover_below_lead AND NOT at_reorder_point) AS only_cover_below_lead,
       count(*) FILTER (at_reorder_point AND cover_below_lead) AS both_drivers,
       sum(unmet) / coalesce(max(history_days), 1) AS units_at_risk,
       coalesce(sum(unmet * base_price_aed) / max(history_days), 0) AS revenue_at_risk_aed
FROM (SELECT *, greatest(sold * lead_time_days - stock_on_hand * history_days, 0) AS unmet
      FROM stock_risk LEFT JOIN pair_demand USING (product_id, store_id))
LEFT JOIN products_raw USING (product_id)
GROUP BY store_id, category
