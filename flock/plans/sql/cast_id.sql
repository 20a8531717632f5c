-- Raw post id next to its 64-bit value.
SELECT id AS id_raw,
       CASE WHEN regexp_full_match(trim(id), '[0-9]{1,19}') THEN TRY_CAST(trim(id) AS BIGINT) END AS id
FROM posts
