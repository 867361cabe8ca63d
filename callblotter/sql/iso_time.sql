-- An ISO date or date-time as a UTC timestamp, else null.
CASE WHEN regexp_full_match(
    $text, '[ \t-\r]*\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?[ \t-\r]*'
) AND NOT regexp_matches($text, '[T ]24:') THEN
    try_cast(regexp_extract($text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') AS TIMESTAMP) - to_minutes(
        coalesce(try_cast(regexp_extract($text, ':.*([+-]\d\d)', 1) AS INTEGER), 0) * 60
        + coalesce(try_cast(regexp_extract($text, ':.*[+-]\d\d:?(\d\d)', 1) AS INTEGER), 0)
        * if(regexp_matches($text, ':.*-'), -1, 1)
    )
END
