"""DuckDB reference SQL for the exact corpus queries. Assumes unique ids in ``documents`` and ``embeddings``."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATES = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), split AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM lowered
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON reachable.other_id = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other_id) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id
FROM sets
"""

SUBSTRING_DEDUP = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS run
    FROM placed
), judged AS (
    SELECT doc_id, place, word,
        place + 19 <= n_words AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM runs
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

QUALITY_RULES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        [one FOR one IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(one, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM split
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS place
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM repeated WHERE repeated.doc_id = split.doc_id) AS n_repeat_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF left(line, 2) IN ('- ', '* ', '• ')]) AS n_bullet_lines,
        len([line FOR line IN lines IF ends_with(line, '...') OR ends_with(line, '…')]) AS n_ellipsis_lines,
        len([word FOR word IN words IF regexp_matches(word, '\pL')]) AS n_lettered_words,
        len(regexp_extract_all(text, '\p{{Lu}}{{2,}}')) AS n_capital_runs
    FROM split
), judged AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
        + 4 * (4 * n_symbols > n_words)::BIGINT
        + 8 * (5 * n_lettered_words < 3 * n_words)::BIGINT
        + 16 * (5 * n_capital_runs > 3 * n_words)::BIGINT
        + 32 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 64 * (n_lines >= 10 AND 5 * n_dup_lines > 3 * n_lines)::BIGINT
        + 128 * (n_lines >= 5 AND 10 * n_bullet_lines > 9 * n_lines)::BIGINT
        + 256 * (n_lines >= 5 AND 10 * n_ellipsis_lines > 3 * n_lines)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits % 4 > 0 AS base_failed, failure_bits = 0 AS kept, failure_bits, 3 AS policy_version
FROM judged
"""

LINE_DEDUP = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(doc_id = keeper, true)), ''))
        AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id"""

_NEAREST_ENTRY_SQL = """
    SELECT vec_id, part, entry, sum((cells.step - book.step) * (cells.step - book.step)) AS error
    FROM cells JOIN {book} AS book USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1"""

_UPDATE_CODEBOOK_SQL = f"""
    SELECT part, entry, place, coalesce(mean, step) AS step
    FROM {{book}} LEFT JOIN (
        SELECT part, entry, place, floor(sum(step) / count(*))::BIGINT AS mean
        FROM cells JOIN ({_NEAREST_ENTRY_SQL}) USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)"""

VECTOR_CODES = f"""
WITH kept AS (
    SELECT * FROM embeddings WHERE list_bool_and([coalesce(isfinite(number), false) FOR number IN embedding])
), numbered AS (
    SELECT vec_id, unnest(embedding) AS number, generate_subscripts(embedding, 1) - 1 AS dimension,
        len(embedding) // 16 AS width
    FROM kept
), cells AS (
    SELECT vec_id, dimension // width AS part, dimension % width AS place, floor(256 * number::DOUBLE)::BIGINT AS step
    FROM numbered
), seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM kept QUALIFY entry < 64
), seeded AS MATERIALIZED (
    SELECT part, entry, place, step FROM cells JOIN seeds USING (vec_id)
), once AS MATERIALIZED ({_UPDATE_CODEBOOK_SQL.format(book="seeded")}
), twice AS MATERIALIZED ({_UPDATE_CODEBOOK_SQL.format(book="once")}
), codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error
    FROM ({_NEAREST_ENTRY_SQL.format(book="twice")}) GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(step::VARCHAR, ',' ORDER BY part, entry, place)) FROM twice) AS codebooks_sha256
FROM codes JOIN kept USING (vec_id)
"""
