-- Every readable file as UTF-8 lines. The bytes are cut into runs of ASCII, single characters, and maximal
-- malformed sequences, of which each becomes U+FFFD.
WITH decoded AS (
    SELECT store, file_path, array_to_string(list_transform(
        regexp_extract_all(hex(file_bytes), '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).(?:[89AB].)?|(?:F0[9AB]|F48|F[123][89AB]).(?:[89AB].){0,2}|..'),
        lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '') AS content
    FROM stored_entries
    WHERE size > 0
), split AS (
    SELECT *, regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines FROM decoded
)
SELECT store, file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM split
