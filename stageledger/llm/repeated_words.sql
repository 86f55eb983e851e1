WITH split AS (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), spelled AS (
    SELECT *, string_agg(word, ' ') OVER onward AS ahead
    FROM placed
    WINDOW onward AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY ahead) > 1 AS recurs FROM spelled
), marked AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY serial ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (serial)
GROUP BY serial, doc_id
