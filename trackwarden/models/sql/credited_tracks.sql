-- One row per deduplicated track and credited name.
WITH separated AS (
    SELECT *, list_reduce(
        [' feat\.? ', ' ft\.? ', ' featuring '],
        lambda credit, word: regexp_replace(credit, word, ';', 'gi'),
        artists
    ) AS credit
    FROM dedup_tracks
), named AS (
    SELECT *, [
        name FOR name IN [trim(piece, E' \t\n\r\f' || chr(11)) FOR piece IN string_split(credit, ';')]
        IF name != ''
    ] AS names
    FROM separated
), credits AS (
    SELECT * EXCLUDE (credit, names),
        generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS artist_name
    FROM named
)
SELECT *, lower(artist_name) AS artist_name_normalized, md5(lower(artist_name)) AS artist_id FROM credits
