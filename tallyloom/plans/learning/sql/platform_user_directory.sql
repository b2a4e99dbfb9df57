SELECT row_number() OVER (ORDER BY user_id DESC) AS position, *, count(*) OVER () AS total_matches
FROM platform_users
QUALIFY position <= 10
