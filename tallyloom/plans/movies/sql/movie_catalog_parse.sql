SELECT movie_id, title,
       TRY_CAST(regexp_extract(title, '\(([0-9]{1,9})\)$', 1) AS INTEGER) AS release_year,
       string_split(genres, '|') AS genre_list
FROM movies
