-- How unequally home wealth is spread over the nation's ZIPs on each date.
-- uses: zip_totals
SELECT date, n AS zip_count, sum(x) AS total, sum((2 * i - n - 1) * x) / (n * total) AS gini,
    sum(x) FILTER (i > n - ceil(n / 100)) / total AS top_1_share,
    sum(x) FILTER (i > n - ceil(n / 10)) / total AS top_10_share
FROM (
    SELECT date, now.tot AS x, row_number() OVER (PARTITION BY date ORDER BY x) AS i,
        count(*) OVER (PARTITION BY date) AS n
    FROM zip_totals WHERE x > 0
)
GROUP BY date, n
