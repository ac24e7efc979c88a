WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), passages AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS place,
           unnest(list_transform(range(len(words) - 49), lambda i: md5(array_to_string(words[i + 1:i + 50], ' '))))
               AS passage
    FROM split
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
