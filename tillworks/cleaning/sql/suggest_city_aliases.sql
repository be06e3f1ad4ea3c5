WITH votes AS (
    SELECT lower(trim(city_raw, ' ')) AS spelling, city, count(*) AS n
    FROM sales_raw JOIN stores USING (store_id) GROUP BY ALL
), winners AS (
    SELECT spelling, city, (sum(n) OVER (PARTITION BY spelling))::BIGINT AS row_count, n / row_count AS city_share
    FROM votes ANTI JOIN city_aliases USING (spelling)
    WHERE spelling <> ''
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY n DESC, city) = 1
)
-- DuckDB measures the distance in bytes, so each character is first replaced by a one-byte stand-in.
SELECT *,
       levenshtein(array_to_string([chr(32 + instr(lower(city), c)::INTEGER) FOR c IN string_split(spelling, '')], ''),
                   array_to_string([chr(32 + instr(lower(city), c)::INTEGER)
                       FOR c IN string_split(lower(city), '')], ''))::INTEGER
           AS edit_distance
FROM winners
