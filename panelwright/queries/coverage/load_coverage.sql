SELECT coalesce(data_type, '(none)') AS data_type, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'no_data') AS n_no_data,
       count(*) AS n_total, n_ok / n_total AS success_rate, n_ok / nullif(n_ok + n_failed, 0) AS decided_success_rate
FROM meta_download_log GROUP BY 1
