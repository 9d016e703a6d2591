WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        nullif(regexp_replace(lower(trim(coalesce(nullif(regexp_extract(source, '^\w+://([^/:?#]+)', 1), ''), source))),
            '^www\.', ''), '') AS host
    FROM documents
),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER along, lead(word, 2) OVER along] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
checked AS (
    SELECT doc_id, host, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines)
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS rule_failed
    FROM split LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS n, avg(CAST(rule_failed AS INT)) AS rate, sum(n * rate) OVER () / sum(n) OVER () AS usual
    FROM checked WHERE host IS NOT NULL GROUP BY host
),
prior AS (
    SELECT sum(n) AS total, any_value(usual * (1 - usual)) AS spread,
        sum(n * (rate - usual) ^ 2) - spread * (count(*) - 1) AS excess,
        spread * (total - sum(n * n) / total - (count(*) - 1)) / excess - 1 AS fitted,
        greatest(2, least(total, if(excess > 1e-9 * total, fitted, total))) AS strength
    FROM hosts
),
verdicts AS (
    SELECT host, (n * rate + strength * usual) / (n + strength) AS shrunk,
        shrunk - sqrt(shrunk * (1 - shrunk) / (n + strength + 1))
            > greatest(0.5, usual + 0.25 * (1 - usual)) AS is_rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND is_rejected IS NOT TRUE AS kept, rule_failed, host, shrunk AS host_failure_rate,
    is_rejected IS TRUE AS host_rejected
FROM checked LEFT JOIN verdicts USING (host)
