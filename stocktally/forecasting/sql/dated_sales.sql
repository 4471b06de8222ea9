-- The sales with the day ds of their date text.
WITH parts AS (
    SELECT *, regexp_extract(
        sales_date,
        '^(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::[0-5]\d(?:\.\d+)?)?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'hour', 'minute', 'sign', 'zone_hours', 'zone_minutes']
    ) AS part
    FROM store_sales
),
measured AS (
    SELECT *, try_cast(part.hour AS INT) * 60 + try_cast(part.minute AS INT) AS minutes,
           try_cast(part.zone_hours AS INT) * 60 + try_cast(part.zone_minutes AS INT) AS zone_minutes
    FROM parts
)
SELECT * EXCLUDE (part, minutes, zone_minutes),
       CASE WHEN part.day LIKE '0000%' OR zone_minutes > 14 * 60 THEN NULL
            ELSE try_cast(part.day AS DATE)
                 + coalesce(floor((minutes - if(part.sign = '-', -1, 1) * zone_minutes) / 1440), 0)::INT END AS ds
FROM measured
