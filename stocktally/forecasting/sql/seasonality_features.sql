-- uses: forecast_calendar
WITH days AS (SELECT DISTINCT ds, ds - DATE '1970-01-01' AS d FROM forecast_calendar),
harmonics AS (
    SELECT *, 'yearly' AS season, 365.25 AS period, unnest(range(1, 11)) AS k FROM days
    UNION ALL
    SELECT *, 'weekly', 7, unnest(range(1, 4)) FROM days
),
waves AS (
    SELECT ds, season || '_sin_' || k AS term, sin(2 * pi() * k * d / period) AS wave FROM harmonics
    UNION ALL
    SELECT ds, season || '_cos_' || k, cos(2 * pi() * k * d / period) FROM harmonics
)
SELECT ds, term, if(abs(wave) < 1e-9, 0, wave) AS feature_value FROM waves
