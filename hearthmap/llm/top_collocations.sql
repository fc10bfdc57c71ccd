WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM texts),
ahead AS (SELECT lang, unnest(list_transform(words, lambda word, place: words[place:place + 4])) AS words FROM pieces),
totals AS (SELECT lang, count(*) AS n FROM ahead GROUP BY lang),
uses AS (SELECT lang, unnest(list_transform(words, lambda word, length: words[:length])) AS words FROM ahead),
frequent AS (SELECT lang, words, count(*) AS f FROM uses GROUP BY ALL HAVING count(*) >= 100),
absorbed AS (
    SELECT lang, words[first:last] AS words, f
    FROM frequent, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
    WHERE first < last AND last <= len(frequent.words) AND last - first + 1 < len(frequent.words)),
cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent ANTI JOIN absorbed USING (lang, words, f)),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
