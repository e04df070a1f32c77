SELECT site, start_time, ts, et_in FROM (
    SELECT site, start_time, end_time,
           start_time + to_seconds(CAST(pos AS BIGINT) * step_seconds) AS ts, et_in
    FROM (SELECT site, start_time, end_time, step_seconds,
                 unnest(et_values) AS et_in, unnest(range(len(et_values))) AS pos
          FROM packed_et))
WHERE ts < end_time
