SELECT metric, count(seconds) AS n, median(seconds) AS median_s, median(wrapped) AS median_wrapped
FROM delay_metrics LEFT JOIN delay_values USING (metric)
GROUP BY metric
