-- Daily posts and authors of each hashtag, beside the posts of the day before.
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
), tags AS (
  SELECT DISTINCT pid, puser, CAST(pdate AS DATE) AS day,
         lower(unnest(regexp_extract_all(tweet, '(^|[^\p{L}\p{Nd}_])(#[\p{L}\p{Nd}_]+)', 2))) AS hashtag
  FROM cur WHERE tweet IS NOT NULL AND pdate IS NOT NULL
), daily AS (
  SELECT hashtag, day, count(*) AS n_posts, count(DISTINCT puser) AS n_users FROM tags GROUP BY hashtag, day
)
SELECT d.hashtag, d.day, d.n_posts, d.n_users, coalesce(b.n_posts, 0) AS n_posts_before,
       d.hashtag IN (SELECT lower(trim(term)) FROM tracked_terms) AS is_tracked
FROM daily d LEFT JOIN daily b ON b.hashtag = d.hashtag AND b.day = d.day - 1
