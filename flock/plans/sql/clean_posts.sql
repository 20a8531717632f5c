-- Cleaned text of every current post (RE2 has no Unicode \s, so white space is spelled out).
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
SELECT pid AS id,
  trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(lower(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tweet,
        'RT[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]@[A-Za-z][A-Za-z0-9_-]+', '', 'g'),
        '@[A-Za-z][A-Za-z0-9_-]+', '', 'g'),
        'http[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'),
        'bit\.ly/[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'),
        '^\[link\]|\[link\]$', '', 'g')),
      '#([^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+)', '\1', 'g'),
    '[!"$%&''()*+,\-./:;<=>?@\[\]^_`{|}~•]+', ' ', 'g'),
    '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'),
    '[0-9]+', '', 'g'),
    ' {2,}', ' ', 'g')) AS text_pipe_clean
FROM cur
