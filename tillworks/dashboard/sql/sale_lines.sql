-- Sale lines with sold_at, their time if it is valid, and their revenue.
SELECT *,
       CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND sale_date >= '0001'
            THEN try_strptime(sale_date, '%Y-%m-%d %H:%M:%S') END AS sold_at,
       unit_price * quantity AS revenue
FROM report_sales
