"""DuckDB reference SQL for the corpus jobs' exact outputs. Model-derived columns are omitted."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

TEXT_STATISTICS_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, {_WORD})) AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), recurring AS (
    FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place + shift) AS repeats
    FROM recurring, range(3) AS shifts(shift) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

# A space represents the end-of-document token, since no word can contain one.
UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(fed >> 1, 3988292384 * (fed & 1))
    FROM (SELECT *, xor(crc, if(step % 8 = 0, ascii((doc_id::VARCHAR)[step // 8 + 1]), 0)) AS fed
          FROM checksums WHERE step < 8 * length(doc_id::VARCHAR))
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 5 = 1 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), '{_CAPITALS}', '{_CAPITALS.lower()}'), {_WORD}), ' ')
           ) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE step = 8 * length(doc_id::VARCHAR)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""
