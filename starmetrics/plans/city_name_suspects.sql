WITH uses AS (
    SELECT state, trim(regexp_replace(lower(strip_accents(city)), '\s+', ' ', 'g')) AS name, count(*) AS uses
    FROM (SELECT state, city FROM shoppers UNION ALL SELECT state, city FROM movements)
    WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT a.state, a.name AS city, b.name AS likely_city, a.uses AS city_uses, b.uses AS likely_uses
FROM uses a JOIN uses b ON a.state = b.state AND a.name <> b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) = 1
  AND (b.uses > a.uses OR b.uses = a.uses AND b.name < a.name)
