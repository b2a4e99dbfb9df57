SELECT rating_id, tenfold AS by_name, tenfold AS by_object, tenfold AS by_batch
FROM (SELECT rating_id, 10 * interaction_count::BIGINT AS tenfold FROM subject_ratings)
