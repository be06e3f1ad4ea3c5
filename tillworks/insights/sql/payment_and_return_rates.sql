-- uses: earliest_orders
SELECT (3 - grouping(s.city) - grouping(s.channel) - grouping(s.fulfillment_type))::INTEGER AS depth,
       coalesce(s.city, 'All') AS city, coalesce(s.channel, 'All') AS channel,
       coalesce(s.fulfillment_type, 'All') AS fulfillment_type, count(*) AS orders,
       count(*) FILTER (status = 'Failed') AS failed, count(*) FILTER (status = 'Refunded') AS refunded,
       count(*) FILTER (return_flag <> 0) AS returned, failed / count(*) AS failure_rate,
       returned / count(*) AS return_rate
FROM earliest_orders JOIN stores s USING (store_id)
GROUP BY ROLLUP (s.city, s.channel, s.fulfillment_type) HAVING count(*) > 0
