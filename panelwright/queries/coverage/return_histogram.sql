-- uses: panel_returns
WITH plausible AS (SELECT return_local AS x FROM panel_returns WHERE return_local BETWEEN -1 AND 2),
bins AS (
    SELECT min(x) AS low, (max(x) - min(x)) / 200 AS width, count(*) AS size, avg(x) AS mean, stddev_pop(x) AS std,
           unnest(range(200))::INT AS bin
    FROM plausible HAVING min(x) < max(x)
), placed AS (
    SELECT least(floor(200 * (x - min(x) OVER ()) / (max(x) OVER () - min(x) OVER ())), 199) AS bin FROM plausible
), counts AS (SELECT bin, count(*) AS hits FROM placed GROUP BY bin)
SELECT b.bin, low + b.bin * width AS lower_edge, low + (b.bin + 1) * width AS upper_edge, coalesce(hits, 0) AS n,
       n / (size * width) AS density,
       exp(-0.5 * pow(((lower_edge + upper_edge) / 2 - mean) / std, 2)) / std / sqrt(2 * pi()) AS normal_density
FROM bins b LEFT JOIN counts c ON c.bin = b.bin
