-- The calendar: every day of 2020-2030.
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::SMALLINT AS year,
       quarter(d)::SMALLINT AS quarter, month(d)::SMALLINT AS month, monthname(d) AS month_name,
       week(d)::SMALLINT AS week, day(d)::SMALLINT AS day, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) days(d)
