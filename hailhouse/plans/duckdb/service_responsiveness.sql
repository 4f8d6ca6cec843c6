SELECT * EXCLUDE (sorted),
    round(list_sum(sorted)::BIGINT * 10 // total_trips * 0.001, 2) AS avg_wait_minutes,
    sorted[1] * 0.01 AS min_wait_minutes,
    sorted[-1] * 0.01 AS max_wait_minutes,
    round((sorted[(total_trips + 1) // 2] + sorted[total_trips // 2 + 1]) * 0.005, 2) AS median_wait_minutes
FROM (
    SELECT hour, time_label, period_of_day, is_peak_hour, count(*) AS total_trips,
        list_sort(list((wait_time_minutes * 100)::BIGINT)) AS sorted
    FROM facts
    WHERE wait_time_minutes >= 0
    GROUP BY ALL
)
