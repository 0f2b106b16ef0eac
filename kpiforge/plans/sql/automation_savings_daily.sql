SELECT s.date,
       round(coalesce((SELECT sum(e.hours_saved) FROM clean_events e
                       WHERE strptime(CAST(e.date_key AS VARCHAR), '%Y%m%d')::DATE
                             BETWEEN s.date - INTERVAL 6 DAY AND s.date), 0), 4) AS hours_weekly,
       round(coalesce((SELECT sum(e.gbp_saved) FROM clean_events e
                       WHERE strptime(CAST(e.date_key AS VARCHAR), '%Y%m%d')::DATE
                             BETWEEN s.date - INTERVAL 6 DAY AND s.date), 0), 4) AS gbp_weekly,
       round(coalesce((SELECT sum(e.gbp_saved) FROM clean_events e
                       WHERE strptime(CAST(e.date_key AS VARCHAR), '%Y%m%d')::DATE <= s.date), 0), 4)
           AS gbp_cumulative
FROM spine s
