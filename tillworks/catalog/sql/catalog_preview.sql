SELECT (row_number() OVER (ORDER BY product_id, barcode, product, brand, item, category, price_aed, unit_cost_aed,
                                    tax_rate, launch_flag))::INTEGER AS sort_no,
       * REPLACE (price_aed::DOUBLE AS price_aed, unit_cost_aed::DOUBLE AS unit_cost_aed, tax_rate::DOUBLE AS tax_rate)
FROM report_products QUALIFY sort_no <= 50
