SELECT *,
       status IN ('scheduled', 'departed', 'delayed')
           AND arrival_time > TIMESTAMPTZ '2026-02-03 12:00:00+00' AS is_active
FROM flights
