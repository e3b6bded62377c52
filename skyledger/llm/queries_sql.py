"""DuckDB versions of the corpus queries that can be expressed in SQL. They expect a `documents` view with unique ids."""

EXACT_DUPLICATES = r"""
    SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
           row_number() OVER copies = 1 AS kept, text_sha256
    FROM (SELECT doc_id, length(coalesce(text, '')) AS chars,
                 sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
          FROM documents)
    WINDOW copies AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)"""

NEAR_DUPLICATE_CLUSTERS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                        FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM worded WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
           min(origin) AS component_id, (SELECT count(*) FROM links WHERE doc_id = reached.doc_id) AS n_links,
           min(origin) = doc_id AS kept
    FROM reached GROUP BY doc_id"""
