-- uses: forecast_calendar
WITH fixed(holiday, month_day, since) AS (
    VALUES ('new_year', '01-01', 1), ('juneteenth', '06-19', 2021), ('independence', '07-04', 1),
           ('veterans', '11-11', 1), ('christmas', '12-25', 1)
),
-- Each of the others is the only such weekday in a span of seven dates.
moving(holiday, weekday, earliest, latest) AS (
    VALUES ('mlk', 'Monday', '01-15', '01-21'), ('presidents', 'Monday', '02-15', '02-21'),
           ('memorial', 'Monday', '05-25', '05-31'), ('labor', 'Monday', '09-01', '09-07'),
           ('columbus', 'Monday', '10-08', '10-14'), ('thanksgiving', 'Thursday', '11-22', '11-28')
),
days AS (
    SELECT *, ds + CASE dayname(ds) WHEN 'Friday' THEN 1 WHEN 'Monday' THEN -1 END AS weekend_day FROM forecast_calendar
)
SELECT vendor_no, ds, holiday, false AS is_observed
FROM days JOIN fixed ON strftime(ds, '%m-%d') = month_day AND year(ds) >= since
UNION ALL
SELECT vendor_no, ds, holiday, true
FROM days JOIN fixed ON strftime(weekend_day, '%m-%d') = month_day AND year(weekend_day) >= since
UNION ALL
SELECT vendor_no, ds, holiday, false
FROM days JOIN moving ON dayname(ds) = weekday AND strftime(ds, '%m-%d') BETWEEN earliest AND latest
