SELECT date_key, date, CAST(week(date) AS INTEGER) AS week, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, dayname(date) AS day_name
FROM dim_date
