WITH spread AS (
    SELECT metric, count(seconds) AS n, min(seconds) AS low, max(seconds) AS high,
        stddev_samp(seconds) * pow(count(seconds), -0.2) AS bandwidth
    FROM delay_values
    WHERE seconds IS NOT NULL
    GROUP BY metric
    HAVING low < high
), curve AS (
    SELECT metric, point, low - 3 * bandwidth + point * (high - low + 6 * bandwidth) / 199 AS x, bandwidth, n
    FROM spread, range(200) AS points (point)
), estimate AS (
    SELECT metric, point, x, bandwidth,
        sum(exp(-pow((x - seconds) / bandwidth, 2) / 2)) / (sqrt(2 * pi()) * n * bandwidth) AS height
    FROM curve JOIN delay_values USING (metric)
    GROUP BY metric, point, x, bandwidth, n
)
SELECT metric, point::INTEGER AS point, x, if(height < 1e-18, 0, height) AS density, bandwidth FROM estimate
