-- Most frequent words in low-scored review comments.
WITH w AS (
    SELECT unnest(regexp_extract_all(lower(comment), '\p{L}+')) AS word
    FROM shop_reviews WHERE score IN (1, 2) AND comment IS NOT NULL
),
c AS (
    SELECT word, count(*) AS occurrences FROM w
    WHERE word NOT IN ('a', 'o', 'e', 'os', 'as', 'de', 'da', 'do', 'em', 'no', 'na', 'que', 'um', 'uma', 'com', 'para', 'é', 'foi', 'mas', 'meu', 'minha')
    GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS position, word, occurrences
FROM c ORDER BY position LIMIT 20
