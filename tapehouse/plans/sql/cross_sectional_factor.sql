SELECT source_system_name, symbol_code, bar_end_time, log_return, count(*) OVER peers AS peer_count,
       if(min(log_return) OVER peers < max(log_return) OVER peers,
          (log_return - avg(log_return) OVER peers) / stddev_samp(log_return) OVER peers, NULL) AS z_score,
       percent_rank() OVER (peers ORDER BY round(log_return, 12)) AS percent_rank
FROM ${futures_returns} WINDOW peers AS (PARTITION BY source_system_name, bar_end_time)
