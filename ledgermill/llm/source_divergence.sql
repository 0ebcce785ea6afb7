WITH texts AS (
    SELECT coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
           ) AS terms
    FROM documents
), vocabulary AS (
    SELECT lang, term
    FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM texts)
    GROUP BY lang, term
    HAVING count(*) >= 30
), counts AS (
    SELECT lang, source, term, coalesce(uses, 0)::HUGEINT + 5 AS own, coalesce(uses, 0) AS uses
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN vocabulary USING (lang)
    LEFT JOIN (
        SELECT lang, source, term, count(*) AS uses
        FROM (SELECT lang, source, unnest(terms) AS term FROM texts)
        GROUP BY lang, source, term
    ) USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, uses,
           1 + 1000000000 * own // sum(own) OVER one_group AS p,
           1 + 1000000000 * overall // sum(overall) OVER one_group AS q
    FROM (SELECT *, sum(uses) OVER (PARTITION BY lang, term) + 5 AS overall FROM counts)
    WINDOW one_group AS (PARTITION BY lang, source)
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), findings AS (
    SELECT lang, source, 'pair' AS part, item, sum(gap) AS value
    FROM (
        SELECT lang, a.source, b.source AS item, abs(a.p - b.p) AS gap FROM shares a JOIN shares b USING (lang, term)
        UNION ALL
        SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
    )
    WHERE source <> item
    GROUP BY lang, source, item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
