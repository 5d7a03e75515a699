WITH texts AS (
    SELECT true AS is_query, item_id AS id, 0 AS row_no, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, row_number() OVER (), text FROM documents
), frequencies AS MATERIALIZED (
    SELECT is_query, id, row_no, term, count(*) AS tf
    FROM (
        SELECT is_query, id, row_no, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), lengths AS (
    SELECT row_no, sum(tf) AS n FROM frequencies WHERE NOT is_query GROUP BY row_no
), factors AS (
    SELECT row_no, 100 - 50 + (50 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM frequencies WHERE NOT is_query GROUP BY term
), scores AS (
    SELECT item.id AS item_id, document.id AS doc_id,
           sum(w * ((1000000000 * document.tf) // (1000 * document.tf + 20 * m::BIGINT)))::BIGINT AS score
    FROM frequencies AS item
    JOIN weights USING (term)
    JOIN frequencies AS document USING (term)
    JOIN factors ON factors.row_no = document.row_no
    WHERE item.is_query AND NOT document.is_query
    GROUP BY item.id, document.row_no, document.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS FIRST))::INTEGER AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
