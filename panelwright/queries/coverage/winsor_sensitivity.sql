-- uses: return_tail_flags
SELECT month, count(*) AS n, lower_limit, upper_limit, count(*) FILTER (tail = 'low') AS n_low,
       count(*) FILTER (tail = 'high') AS n_high, avg(return_local) AS mean_raw, stddev_samp(return_local) AS std_raw,
       avg(capped) AS mean_winsorized, stddev_samp(capped) AS std_winsorized,
       avg(return_local) FILTER (tail IS NULL) AS mean_trimmed
FROM (SELECT *, CASE tail WHEN 'low' THEN lower_limit WHEN 'high' THEN upper_limit ELSE return_local END AS capped
      FROM return_tail_flags)
GROUP BY ALL
