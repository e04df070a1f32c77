parsed AS (
    SELECT *, trim(collected) AS t FROM lab_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY collected) = 1
),
timed AS (
    SELECT *,
      CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(t, '\d{1,2}-[A-Za-z]{3}-\d{4} \d{1,2}:\d{2}') THEN try_strptime(t, '%d-%b-%Y %H:%M')
           WHEN regexp_full_match(t, '\d{1,2}-[A-Za-z]{3}-\d{2}') THEN try_strptime(
                substr(t, 1, length(t) - 2)
                || CAST((CASE WHEN CAST(right(t, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END)
                        + CAST(right(t, 2) AS INTEGER) AS VARCHAR), '%d-%b-%Y')
      END AS ts,
      CASE WHEN regexp_full_match(trim(sig_fig_value), '[+-]?(\d+(\.\d*)?|\.\d+)')
           THEN TRY_CAST(trim(sig_fig_value) AS DOUBLE) END AS num
    FROM parsed
)
