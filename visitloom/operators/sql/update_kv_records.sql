WITH updated AS (
    SELECT record_id, packed AS original, string_split(packed, '|') AS pieces,
        list_position([starts_with(piece, 'city=') FOR piece IN pieces], true) AS place,
        if(place IS NULL, original, array_to_string(pieces[:place - 1] || ['city=withheld'] || pieces[place + 1:], '|'))
            AS rewritten
    FROM session_archive
)
SELECT record_id, rewritten AS packed, rewritten IS DISTINCT FROM original AS changed FROM updated
