SELECT unnest(['before', 'after']) AS layout, * FROM (SELECT full_date, count(*) AS total_trips FROM facts GROUP BY ALL)
