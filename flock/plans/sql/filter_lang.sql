-- Typed posts in Portuguese.
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(trim(id), '[0-9]{1,19}') THEN TRY_CAST(trim(id) AS BIGINT) END AS pid,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS pdate,
         CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS puser,
         CASE WHEN regexp_full_match(trim(nlikes), '[0-9]+') THEN TRY_CAST(trim(nlikes) AS BIGINT) END AS plikes,
         *
  FROM posts
), cur AS (
  SELECT * FROM typed WHERE pid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pid ORDER BY fetched_at DESC) = 1
)
SELECT pid AS id, pdate AS date, tweet, puser AS user_id, plikes AS nlikes, lang, fetched_at
FROM typed WHERE pid IS NOT NULL AND lang = 'pt'
