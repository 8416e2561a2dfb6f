WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )), '[^\x20\x09]+') AS words
    FROM documents
), windows AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda place: words[place:place + 3])) AS words
    FROM pieces
), counts AS (
    SELECT lang, array_to_string(words[1:size], ' ') AS phrase, size, count(*) AS f
    FROM windows, range(1, 5) AS sizes (size)
    WHERE size <= len(words)
    GROUP BY ALL
    HAVING f >= 30
), totals AS (
    SELECT lang, count(*) AS n FROM windows GROUP BY lang
), contained AS (
    SELECT lang, array_to_string(string_split(phrase, ' ')[head:tail], ' ') AS phrase, max(f) AS longer_f
    FROM counts, range(1, 5) AS heads (head), range(1, 5) AS tails (tail)
    WHERE head < tail AND tail <= size AND tail - head + 1 < size
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, cut,
        array_to_string(string_split(phrase, ' ')[1:cut], ' ') AS front,
        array_to_string(string_split(phrase, ' ')[cut + 1:size], ' ') AS rest
    FROM counts, range(1, 4) AS places (cut)
    WHERE cut < size
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, fronts.f AS l, rests.f AS r,
        CAST(2000000 * CAST(a AS HUGEINT) // (fronts.f + rests.f) AS BIGINT) AS score
    FROM cuts
    JOIN counts AS fronts ON (fronts.lang, fronts.phrase) = (cuts.lang, front)
    JOIN counts AS rests ON (rests.lang, rests.phrase) = (cuts.lang, rest)
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest
JOIN totals USING (lang)
LEFT JOIN contained USING (lang, phrase)
WHERE 100 * coalesce(longer_f, 0) < 80 * a
QUALIFY rank <= 2000
