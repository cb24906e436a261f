"""DuckDB reference SQL that gives the expected results of the exact queries on the same datasets."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM firsts
"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON (parts.host = rules.host OR ends_with(parts.host, '.' || rules.host)) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""

DOCUMENT_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words FROM repeated, range(8) steps(step) GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        lower(regexp_replace(line, '\PL+', '', 'g')) AS letters
    FROM (SELECT doc_id, source, md5(text) AS digest, unnest(string_split(text, chr(10))) AS line FROM texts)
), hosts AS (
    SELECT source, count(DISTINCT text) AS host_documents FROM texts GROUP BY source
), frequent AS (
    SELECT lines.source, letters, arg_min(digest, doc_id) AS first_digest
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
    WHERE letters <> '' GROUP BY ALL
    HAVING count(DISTINCT digest) > 4 AND (count(DISTINCT digest) > 0.005 * any_value(host_documents)
        OR max(len(regexp_extract_all(line, '\pL+'))) > 2 OR length(letters) > 20)
), marked AS (
    SELECT doc_id, line, line_words, digest = first_digest AS is_first,
        sum(line_words) OVER whole AS text_words,
        sum(line_words) FILTER (first_digest IS NOT NULL) OVER whole AS frequent_words
    FROM lines
    LEFT JOIN frequent ON lines.source IS NOT DISTINCT FROM frequent.source AND lines.letters = frequent.letters
    WINDOW whole AS (PARTITION BY doc_id)
), judged AS (
    SELECT *, CASE WHEN is_first THEN text_words - frequent_words >= 20 AND 2 * frequent_words <= text_words
        ELSE is_first IS NOT NULL END AS is_removed
    FROM marked
), by_lines AS (
    SELECT doc_id,
        count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
        count(*) FILTER (is_removed) AS n_removed_lines,
        coalesce(sum(line_words) FILTER (is_removed), 0)::BIGINT AS n_removed_words
    FROM judged GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, n_removed_lines, n_removed_words
    FROM texts JOIN by_lines USING (doc_id) LEFT JOIN covered USING (doc_id)
), verdicts AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        n_removed_words > 0 AND (n_words - n_removed_words < 20 OR 2 * n_removed_words > n_words) AS depleted
    FROM measures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, n_removed_lines, n_removed_words, depleted
FROM verdicts
"""
