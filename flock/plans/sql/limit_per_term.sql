-- The first 100 posts per term by date (nulls last), id.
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
), terms AS (
  SELECT trim(term) AS term, arg_min(lang, seq) AS tlang, arg_min(since, seq) AS tsince
  FROM tracked_terms WHERE trim(term) <> '' GROUP BY trim(term)
), routed AS (
  SELECT t.term, t.tlang, t.tsince, c.* FROM cur c JOIN terms t
    ON c.tweet IS NOT NULL
   AND regexp_matches(lower(c.tweet), '(^|[^\p{L}\p{Nd}_])' || regexp_escape(lower(t.term)) || '([^\p{L}\p{Nd}_]|$)')
)
SELECT term, pid AS id, pdate AS date,
       CAST(row_number() OVER (PARTITION BY term ORDER BY pdate ASC NULLS LAST, pid) AS INTEGER) AS rank
FROM routed QUALIFY rank <= 100
