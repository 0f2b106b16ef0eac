-- builds on: kpi_daily
, framed AS (
    SELECT kpi_name, date, value,
           count(value) OVER w AS n,
           median(value) OVER w AS baseline,
           mad(value) OVER w AS mad,
           stddev_pop(value) OVER w AS sd
    FROM kpi_daily
    WINDOW w AS (PARTITION BY kpi_name ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
), robust_scores AS (
    SELECT kpi_name, date, value, baseline,
           abs(value - baseline) / CASE WHEN mad > 0 THEN 1.4826 * mad WHEN sd > 0 THEN sd ELSE 1e-9 END AS score
    FROM framed WHERE n >= 14
)
SELECT kpi_name, date, round(value, 4) AS value, round(baseline, 4) AS baseline, round(score, 4) AS score,
       'open' AS status, CAST(NULL AS VARCHAR) AS scenario_tag
FROM robust_scores WHERE score > 3.0
