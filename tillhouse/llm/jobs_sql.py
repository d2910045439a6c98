"""DuckDB SQL reference queries for the jobs in `jobs` that can be expressed in SQL."""

NEAR_DUPLICATE_COMPONENTS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))])
                AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    meetings AS (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM meetings JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
        WHERE 100 * common >= 75 * (one.size + other.size - common)),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id, count(*) AS component_rows
    FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS = """
    WITH rules(verdict, rule_host, rule_path) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
            ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    addresses AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
