"""Brute-force reference implementations of the `queries` that can be expressed in DuckDB SQL."""

from fraudloom.llm.line_rules import BOILERPLATE_PHRASES, MENU_LABELS

_WORD = r"'[^\x20\x09-\x0D]+'"
_SPACE = r"[\x20\x09-\x0D]"
_WORDED = f"""
worded AS (SELECT doc_id, concat(text) AS text, regexp_extract_all(concat(text), {_WORD}) AS w FROM documents)"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""

LINE_QUALITY = rf"""
WITH {_WORDED},
windows AS (SELECT doc_id, i, w[i:i + 2] AS words FROM (SELECT *, unnest(range(1, len(w) - 1)) AS i FROM worded)),
repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, line, regexp_extract_all(line, {_WORD}) AS w,
           len(list_filter(regexp_split_to_array(line, '{_SPACE}')[2:],
                           lambda word: word IN ('|', '>', '»', '›', '·', '•', '/'))) AS separators
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM worded)
),
judged_lines AS (
    SELECT *, CASE
        WHEN regexp_full_match(lower(line), '\W*({"|".join(MENU_LABELS)})\W*') OR separators * 5 > len(w)
        THEN 'navigation'
        WHEN len(w) <= 30 AND regexp_matches(lower(line), '{"|".join(BOILERPLATE_PHRASES)}') THEN 'boilerplate'
        WHEN NOT regexp_matches(line || ' ', '[.!?…:;]["''”’»)\]]*{_SPACE}|[。！？।؟]')
          OR len(regexp_extract_all(line, '[#*$%&|<>]')) > greatest(len(w) / 2, 2)
          OR len(regexp_extract_all(line, '[!?][!?]+')) > greatest(len(w) / 4, 1)
        THEN 'punctuation' END AS fault
    FROM lines WHERE len(w) > 0
),
by_line AS (
    SELECT doc_id, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (fault = 'navigation') AS n_navigation_lines,
           count(*) FILTER (fault = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (fault = 'punctuation') AS n_punctuation_lines,
           coalesce(sum(length(array_to_string(w, ''))) FILTER (fault IS NOT NULL), 0)::BIGINT AS lost_chars
    FROM documents LEFT JOIN judged_lines USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(text, '{_SPACE}', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 2 * coalesce(repeats.n_repeat_words, 0) > n_words AS base_failed,
       NOT base_failed AND 2 * lost_chars <= word_chars AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_chars
FROM worded JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH {_WORDED},
words AS (SELECT doc_id, unnest(range(1, len(w) + 1)) AS i, unnest(w) AS word FROM worded),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER thirteen AS passage FROM words
    WINDOW thirteen AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER thirteen = 13
),
removed AS (
    SELECT DISTINCT doc_id, i + step AS i
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)), range(13) AS steps(step)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, i) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed, sha256(concat(kept_text)) AS kept_sha256,
       (SELECT count(*) FROM removed r WHERE r.doc_id = worded.doc_id AND NOT EXISTS (
            SELECT * FROM removed before WHERE before.doc_id = r.doc_id AND before.i = r.i - 1)) AS n_intervals
FROM worded LEFT JOIN kept USING (doc_id)"""
