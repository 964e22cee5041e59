"""Reference corpus queries in plain DuckDB SQL, without hash-based matching, sketches or pruning."""

_WORDS_SQL = r"""SELECT doc_id, source, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"""


def _word_windows_sql(length: int) -> str:
    return f"""SELECT doc_id, start, array_to_string(words[start : start + {length - 1}], ' ') AS passage
        FROM (SELECT *, unnest(range(1, len(words) - {length - 2})) AS start FROM split)"""


LINE_FREQUENCY_SQL = rf"""
WITH split AS ({_WORDS_SQL}),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM ({_word_windows_sql(5)}) QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(5) steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT *, len(string_split(normalised, ' ')) AS n_words FROM (
        SELECT *, regexp_replace(lower(line), '[0-9]+', '0', 'g') AS folded,
            trim(regexp_replace(folded, '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS normalised
        FROM (
            SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                generate_subscripts(string_split(text, chr(10)), 1) - 1 AS number
            FROM split
        )
    ) WHERE normalised != ''
),
judged AS (
    SELECT lines.*, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, normalised) AS holders,
        holders > 100 OR holders >= 5 AND 20 * holders > host_documents AS frequent
    FROM lines JOIN (SELECT source, count(*) AS host_documents FROM split GROUP BY source) hosts
        ON lines.source IS NOT DISTINCT FROM hosts.source
),
per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, sum(n_words) FILTER (frequent) AS lost,
        list(number::INTEGER ORDER BY number) FILTER (frequent) AS removed
    FROM judged GROUP BY doc_id
),
counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(removed, []) AS removed_lines,
        coalesce(lost, 0)::BIGINT AS n_removed_words
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, depleted, removed_lines, n_removed_words
FROM (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, n_words - n_removed_words AS rest,
        n_removed_words > 0 AND (rest < 10 OR 10 * rest < 3 * n_words) AS depleted
    FROM counted
)
"""

BALANCED_SHARDS_SQL = """
WITH sized AS (SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents),
placed AS (
    SELECT *, (sum(size) OVER (ORDER BY doc_id) - size)::BIGINT AS byte_offset,
        ((2 * byte_offset + size) * 24 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, byte_offset FROM placed
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

REPEATED_PASSAGES_SQL = f"""
WITH split AS ({_WORDS_SQL}),
removed AS (
    SELECT DISTINCT doc_id, start + step AS place
    FROM (FROM ({_word_windows_sql(50)}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)), range(50) steps(step)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
