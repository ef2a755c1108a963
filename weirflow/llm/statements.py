"""DuckDB reference queries for testing the corpus query columns that can be expressed in SQL."""

from weirflow.llm.frames import WORD

PAGE_REVISITS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
        row_number() OVER copies > 1 AS repeats, first(page_id) OVER copies AS first_page
    FROM pages WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST))
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digits, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) & 31)]
        FOR n IN range(32)], '') AS payload_digest,
    if(repeats, 'revisit', 'response') AS record_type, if(repeats, first_page, NULL) AS refers_to
FROM payloads"""

BASE_MEASURES_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '{WORD}') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD}')] AS lines
    FROM documents),
places AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT number, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM places WINDOW w AS (PARTITION BY number ORDER BY place)),
twins AS (FROM windows QUALIFY count(three) OVER (PARTITION BY number, three) > 1),
repeats AS (
    SELECT number, count(DISTINCT covered) AS repeated
    FROM (SELECT number, unnest(range(place, place + 3)) AS covered FROM twins) GROUP BY number)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (number)"""

UNIGRAM_SCORES_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
        [ascii((doc_id::TEXT)[n // 8 + 1])::BIGINT >> (n % 8)
            FOR n IN range(8 * length(doc_id::TEXT))] AS bits,
        xor(4294967295, list_reduce([4294967295] || bits,
            lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384))) AS crc32,
        doc_id IS NOT NULL AND crc32 % 10 = 0 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS lowered
    FROM documents),
tokens AS (
    SELECT number, doc_id, held_out, unnest(regexp_extract_all(lowered, '{WORD}') || ['']) AS token
    FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1)
        / (SELECT coalesce(sum(c), 0) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY number, doc_id, held_out"""
