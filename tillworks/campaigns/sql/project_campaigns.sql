-- uses: campaign_offers
SELECT campaign_id, product_id, store_id, volume / scale AS units, price::DOUBLE AS price_aed,
       volume * price / scale AS revenue_aed, volume * (base_price_aed - price) / scale AS spend_aed,
       volume * (price - unit_cost_aed) / scale AS profit_aed
FROM campaign_offers
