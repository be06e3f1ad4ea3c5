SELECT product_id, barcode, product, brand, item, category, price_aed::DOUBLE AS price_aed,
       unit_cost_aed::DOUBLE AS unit_cost_aed, tax_rate::DOUBLE AS tax_rate, launch_flag
FROM (SELECT if(COLUMNS(*)::VARCHAR IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, COLUMNS(*)) FROM report_products)
