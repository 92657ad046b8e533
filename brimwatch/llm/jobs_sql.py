"""DuckDB reference queries that give the expected output of selected corpus jobs in tests."""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes of_a ON of_a.doc_id = a JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * shared >= 85 * (of_a.n_shingles + of_b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
item_windows AS (
    SELECT CAST(id AS VARCHAR) AS item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS content
    FROM texts WHERE kind = 'item' AND len(words) > 0),
document_windows AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM texts, (SELECT DISTINCT size FROM item_windows) WHERE kind = 'document'),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(start, start + size)) AS place
          FROM document_windows JOIN item_windows USING (size, content))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE kind = 'document'
"""

DEDUPLICATED_TEXTS = r"""
WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_extract_all(coalesce(text, ''), '([\x20\x09-\x0D]*)[^\x20\x09-\x0D]+', 1) AS gaps
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(gaps) AS gap, unnest(range(len(words))) AS place FROM texts),
passages AS (
    SELECT doc_id, place, md5_number(string_agg(word, ' ') OVER fifty) AS content FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50),
repeats AS (SELECT doc_id, place FROM passages QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id),
cut AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS is_cut FROM repeats),
marked AS (
    SELECT *, lag(is_cut) OVER (PARTITION BY doc_id ORDER BY place) AS follows_cut
    FROM words LEFT JOIN cut USING (doc_id, place)),
rests AS (
    SELECT doc_id, count(is_cut) AS removed_words, string_agg(
        CASE WHEN is_cut AND follows_cut THEN '' WHEN is_cut THEN gap ELSE gap || word END, '' ORDER BY place) AS rest
    FROM marked GROUP BY doc_id)
SELECT doc_id, coalesce(rest, '') || regexp_extract(text, '[\x20\x09-\x0D]*$') AS text, len(words) AS word_count,
       coalesce(removed_words, 0) AS removed_words
FROM texts LEFT JOIN rests USING (doc_id)
"""

LICENSES_BY_WORDING = r"""
WITH texts AS (
    SELECT *, ' ' || coalesce(array_to_string(words, ' '), '') || ' ' AS spaced,
           list_distinct([words[i] || ' ' || words[i + 1] || ' ' || words[i + 2] FOR i IN range(1, len(words) - 1)])
               AS shingles
    FROM (SELECT *, [lower(word) FOR word IN regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+')] AS words
          FROM (SELECT 'file' AS kind, doc_id, path, text FROM source_files
                UNION ALL BY NAME SELECT 'full' AS kind, license_id, full_text AS text FROM known_licenses
                UNION ALL BY NAME SELECT 'notice' AS kind, license_id, notice_text AS text FROM known_licenses))),
files AS (
    SELECT * EXCLUDE (license_id), regexp_replace(path, '/?[^/]*$', '') AS folder,
           regexp_matches(path, '(?i)(^|/)(licen[cs]e|copying)([.-][^/]*)?$') AS is_license_file
    FROM texts WHERE kind = 'file'),
alike AS (
    SELECT f.doc_id, k.license_id, len(list_intersect(f.shingles, k.shingles)) AS shared,
           shared / (len(f.shingles) + len(k.shingles) - shared) AS jaccard
    FROM files f, texts k WHERE is_license_file AND k.kind = 'full'),
tags AS (
    SELECT doc_id, lower(unnest(regexp_extract_all(tag, '[A-Za-z0-9][A-Za-z0-9.+-]*'))) AS name
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '(?i)SPDX-License-Identifier:([^\r\n]*)', 1)) AS tag
          FROM files WHERE NOT is_license_file)),
stated AS (
    SELECT doc_id, first(license_id ORDER BY jaccard DESC, license_id) AS license
    FROM alike WHERE jaccard >= 0.8 GROUP BY doc_id
    UNION SELECT f.doc_id, k.license_id FROM files f, texts k
        WHERE NOT is_license_file AND k.kind = 'notice' AND contains(f.spaced, k.spaced)
    UNION SELECT doc_id, coalesce(license_id, 'NOASSERTION')
        FROM tags LEFT JOIN known_licenses ON name = lower(license_id) WHERE name NOT IN ('and', 'or', 'with')),
own AS (
    FROM stated
    UNION ALL SELECT doc_id, 'NOASSERTION' FROM files ANTI JOIN stated USING (doc_id)
        WHERE is_license_file OR contains(spaced, ' licensed under ')),
inherited AS (
    SELECT f.doc_id, license, above.folder AS inherited_from
    FROM (FROM files ANTI JOIN own USING (doc_id)) f, files above JOIN own ON own.doc_id = above.doc_id
    WHERE above.is_license_file AND (above.folder = '' OR starts_with(f.path, above.folder || '/'))
    QUALIFY rank() OVER (PARTITION BY f.doc_id ORDER BY length(above.folder) DESC) = 1)
SELECT doc_id, path, string_agg(DISTINCT license, ', ' ORDER BY license) AS licenses, inherited_from
FROM source_files LEFT JOIN (FROM own UNION ALL BY NAME FROM inherited) USING (doc_id)
GROUP BY doc_id, path, inherited_from
"""
