WITH topics(topic, telling) AS (
    VALUES ('room', ['room', 'bed', 'bathroom', 'shower', 'suite']),
        ('food', ['breakfast', 'dinner', 'buffet', 'café']),
        ('staff', ['staff', 'service', 'desk', 'host', 'housekeeping']),
        ('facilities', ['pool', 'spa', 'garden', 'lift']),
        ('location', ['location', 'view', 'beach', 'neighbourhood'])
),
sentences AS (
    SELECT md5(review_text) AS review, generate_subscripts(parts, 1) AS sentence,
        date_trunc('month', timezone('UTC', landed_at))::DATE AS landed_month,
        regexp_extract_all(replace(unnest(parts), '’', ''''), '\p{L}+(''\p{L}+)*') AS found
    FROM (SELECT *, regexp_split_to_array(review_text, '[.!?\n]') AS parts FROM clean_reviews)
),
tokens AS (
    SELECT review, sentence, landed_month, lower(unnest(found)) AS word,
        generate_subscripts(found, 1) AS place
    FROM sentences
),
scored AS (
    SELECT *, coalesce(lag(intensity) OVER reading, 1) AS factor,
        lag(negates, 1, false) OVER reading
            OR (factor <> 1 AND lag(negates, 2, false) OVER reading) AS negated
    FROM (SELECT *, word IN ('no', 'not', 'never') OR word LIKE '%n''t' AS negates FROM tokens)
    LEFT JOIN sentiment_lexicon USING (word)
    WINDOW reading AS (PARTITION BY review, sentence ORDER BY place)
),
judged AS (
    SELECT review, landed_month, list(word) AS used, coalesce(round(
        avg(greatest(-1, least(1, polarity * factor)) * CASE WHEN negated THEN -0.5 ELSE 1 END)
            FILTER (polarity <> 0), 9), 0) AS mean
    FROM scored
    GROUP BY review, sentence, landed_month
)
SELECT topic, landed_month, count(*) AS mentions, count(DISTINCT review) AS n_reviews,
    count(*) FILTER (mean > 0.1) AS n_positive, count(*) FILTER (mean < -0.1) AS n_negative,
    avg(mean) AS avg_polarity
FROM judged JOIN topics ON list_has_any(used, telling)
GROUP BY topic, landed_month
