SELECT min(user_id) AS user_id, coalesce(u.real_name, '未知姓名') AS real_name,
       coalesce(u.age, 1) AS age, coalesce(u.major, 'N/A') AS major, count(*) AS copies
FROM platform_users u
WHERE (u.real_name IS NULL)::INTEGER + (u.age IS NULL)::INTEGER + (u.major IS NULL)::INTEGER <= 1
GROUP BY u.real_name, u.age, u.major
