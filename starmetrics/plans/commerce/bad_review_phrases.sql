WITH comments AS (
    SELECT score <= 2 AS low, regexp_extract_all(lower(comment), '\p{L}+') AS words
    FROM shop_reviews WHERE score IS NOT NULL AND comment IS NOT NULL),
phrases AS (
    SELECT low, words[i] || ' ' || words[i + 1] AS phrase
    FROM (SELECT low, words, unnest(range(1, len(words))) AS i FROM comments)),
counts AS (SELECT phrase, count(*) FILTER (low) AS k, count(*) FILTER (NOT low) AS o FROM phrases GROUP BY phrase),
cells AS (SELECT *, sum(k) OVER ()::DOUBLE AS l, sum(o) OVER ()::DOUBLE AS m FROM counts)
SELECT phrase, k AS low_count, o AS other_count,
       round(CASE WHEN k * m < o * l THEN -2 ELSE 2 END * (
           CASE WHEN k > 0 THEN k * ln(k / ((k + o) * l / (l + m))) ELSE 0 END
           + CASE WHEN o > 0 THEN o * ln(o / ((k + o) * m / (l + m))) ELSE 0 END
           + CASE WHEN l > k THEN (l - k) * ln((l - k) / ((l + m - k - o) * l / (l + m))) ELSE 0 END
           + CASE WHEN m > o THEN (m - o) * ln((m - o) / ((l + m - k - o) * m / (l + m))) ELSE 0 END), 2) AS score
FROM cells WHERE k > 0
