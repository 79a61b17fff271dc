WITH dates AS (
    SELECT (moment AT TIME ZONE 'UTC')::DATE AS seen
    FROM (SELECT tick_time AS moment FROM ticks UNION ALL SELECT l2_time FROM book_levels
          UNION ALL SELECT release_time FROM economic_data)
), calendar AS (
    SELECT unnest(generate_series(min(seen), max(seen) + 1, INTERVAL 1 DAY))::DATE AS date FROM dates
)
SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::INT AS year, month(date)::INT AS month,
       day(date)::INT AS day, isodow(date)::INT AS day_of_week
FROM calendar
