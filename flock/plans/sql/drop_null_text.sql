-- Raw posts with text.
SELECT * FROM posts WHERE tweet IS NOT NULL
