SELECT row_number() OVER (ORDER BY study_id DESC) AS position,
       study_id, title, subject_name, creator, count(*) OVER () AS total_matches
FROM study_logs
WHERE contains(translate(concat_ws('|', title, subject_name, summary, creator), 'MOCKTES', 'mocktes'),
               'mock test')
QUALIFY position BETWEEN 11 AND 20
