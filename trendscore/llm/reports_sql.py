"""DuckDB reference queries for the reports that can be expressed in SQL. Word windows are compared exhaustively."""

REPEATED_PASSAGES = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated) USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH split AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_LOWERCASE_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
passages AS (
    SELECT item, size, array_to_string(words[place : place + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)),
stretches AS (
    SELECT doc_id, place, size, array_to_string(words[1 : size], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT size FROM passages) ON size <= len(words)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS hit
          FROM stretches JOIN passages USING (size, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
