-- Each raw date plus one second, printed back.
SELECT date,
       strftime(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END + INTERVAL 1 SECOND,
                '%Y-%m-%d %H:%M:%S') AS next_date
FROM posts
