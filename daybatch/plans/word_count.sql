-- Words split at space, tab, line feed, carriage return and form feed.
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
