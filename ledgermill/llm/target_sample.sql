WITH words AS (
    SELECT doc_id, is_target,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           )) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
), buckets AS (
    -- CRC-32, a bit at a time and each byte's lowest bit first. 3988292384 is its reflected polynomial.
    SELECT word,
           xor(4294967295, list_reduce(
               list_transform(range(bit_length(bits)), lambda place: get_bit(bits, xor(place, 7)::INT)::BIGINT),
               lambda crc, digit: xor(crc >> 1, 3988292384 * (xor(crc, digit) & 1)),
               4294967295
           )) % 10000 AS bucket
    FROM (SELECT DISTINCT word, encode(word)::BIT AS bits FROM words)
), gains AS (
    SELECT bucket,
           floor(1000 * ln(
               (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
           ))::BIGINT AS gain
    FROM (
        SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
        FROM words JOIN buckets USING (word)
        GROUP BY bucket
    )
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight
    FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN buckets USING (word) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), scores AS (
    SELECT *, n_features >= 20 AS eligible,
           (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
           weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM weights
), places AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place FROM scores
)
SELECT doc_id, n_features, weight, score,
       CASE WHEN eligible AND place <= 10 * count_if(eligible) OVER () // 100 THEN place END AS rank,
       n_features AS n_words
FROM places
