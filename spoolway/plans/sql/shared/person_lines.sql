-- The lines of local CSV files and of remote files of record literals, parsed as persons.
WITH shapes(store, ending, shape) AS (
    VALUES ('local', '.csv', '^(I),(S|[^,"]*),(S|[^,"]*),(I),(S|[^,"]*),(D),(D)$'),
           ('remote', '.rec', '^\{id=(I),fname=(S),lname=(S),age=(I),gender=(S),score=(D),total=(D)\}$')
), matched AS (
    SELECT *, split(regexp_replace(line_text,
               (shape).replace('I', '-?[0-9]+').replace('S', '"(?:[^"\\]|\\["\\])*"')
                      .replace('D', '-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'),
               replace('\1 \2 \3 \4 \5 \6 \7', ' ', chr(10))), chr(10)) AS raw,
           list_transform(raw, lambda field: regexp_replace(if(prefix(field, '"'), field[2:-2],
               replace(field, '\', '\\')),
                                                            '\\(.)', '\1', 'g')) AS fields
    FROM stored_lines JOIN shapes USING (store)
    WHERE suffix(file_path, ending)
)
SELECT store, file_path, line_no, line_text, TRY_CAST(fields[1] AS INT) AS id, fields[2] AS fname, fields[3] AS lname,
       TRY_CAST(fields[4] AS INT) AS age, fields[5] AS gender, TRY_CAST(fields[6] AS FLOAT) AS score,
       TRY_CAST(fields[7] AS DOUBLE) AS total,
       (id IS NOT NULL AND age IS NOT NULL AND isfinite(score) AND isfinite(total)) IS TRUE AS ok
FROM matched
