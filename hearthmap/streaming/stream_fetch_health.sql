SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, mode, count(*) AS requests,
    count(*) FILTER (NOT ok) AS failed, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (ok AND coalesce(len(entries), 0) = 0) AS empty_answers
FROM directory_requests
GROUP BY ALL
