WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, instr(filter_order, letter)::INTEGER AS step, letter
    FROM orders, letters
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS is_good, toxic = 1 AS is_toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, coalesce(list_min([place FOR place IN range(1, 6) IF contains(failed, filter_order[place])]), 6) AS goes_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(goes_at > step, n, 0))::BIGINT AS kept,
        sum(if(goes_at = step, n, 0))::BIGINT AS removed,
        sum(if(goes_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(goes_at = step AND is_good, n, 0))::BIGINT AS good_lost,
        sum(if(goes_at = step AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley, letter AS filter
FROM counted
