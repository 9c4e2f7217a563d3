-- Distances between the sources of each language, and the terms that set a source apart.
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30
), langs AS (
    SELECT lang, sum(n) AS total, count(*) AS terms FROM kept GROUP BY ALL
), usual AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 5)) // (total + 5 * terms) AS q FROM kept JOIN langs USING (lang)
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), cells AS (
    SELECT s.lang, s.source, k.term, count(w.id) AS n
    FROM sources s JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = s.lang AND w.source = s.source AND w.term = k.term
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 5))
           // (sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p
    FROM cells
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares JOIN usual USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
