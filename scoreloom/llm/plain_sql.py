"""DuckDB reference queries over a ``documents`` view. They are not designed to scale."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# The columns of `queries.language_model_scores` that do not depend on Gibbs sampling.
# DuckDB has no CRC-32, so a ``folds`` table must supply the ``held_out`` flag for each ``doc_id``.
UNIGRAM_SCORES_SQL = f"""
WITH texts AS (
    SELECT doc_id, held_out,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN folds USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' end')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

HOST_QUALITY_SQL = rf"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS ls
    FROM documents
), windows AS (
    SELECT doc_id, i, words[i:i + 7] AS eight
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS i FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(i, i + 8)) AS place FROM windows) GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(ls) - len(list_distinct(ls)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           concat_ws(',',
               CASE WHEN n_words < 20 THEN 'short' END,
               CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeats' END,
               CASE WHEN 100 * n_symbols > 40 * n_words THEN 'symbols' END,
               CASE WHEN 2 * n_dup_lines > len(ls) THEN 'duplicate_lines' END,
               CASE WHEN 2 * len(regexp_extract_all(whole, '\p{{Lu}}')) > word_chars
                    THEN 'capitals' END) AS failures
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (failures <> '') AS failed
    FROM measured GROUP BY source
), moments AS (
    SELECT avg(failed / n) AS mean, avg(1 / n) AS noise,
           var_pop(failed / n) - mean * (1 - mean) * noise AS spread
    FROM hosts WHERE source IS NOT NULL
), beta AS (
    SELECT coalesce(mean, 0) AS prior_mean,
           CASE WHEN mean IS NULL THEN 2 WHEN spread <= 0 THEN 1000
                ELSE least(greatest(mean * (1 - mean) * (1 - noise) / spread - 1, 2), 1000)
           END AS weight
    FROM moments
), verdicts AS (
    SELECT source, (failed + prior_mean * weight) / (n + weight) AS host_rate,
           source IS NOT NULL
               AND host_rate - 2 * sqrt(host_rate * (1 - host_rate) / (n + weight + 1))
                   > greatest(0.5, prior_mean) AS host_blocked
    FROM hosts, beta
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failures = '' AND NOT host_blocked AS kept, failures, host_rate, host_blocked
FROM measured JOIN verdicts ON measured.source IS NOT DISTINCT FROM verdicts.source
"""
