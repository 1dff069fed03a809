-- Masked email and phone per distinct profile row.
SELECT customer_id,
       CASE WHEN email IS NULL OR strpos(email, '@') = 0 THEN 'N/A'
            ELSE substr(split_part(email, '@', 1), 1, 2) || '***@' || substr(email, strpos(email, '@') + 1) END AS email_masked,
       CASE WHEN phone IS NULL OR length(phone) < 4 THEN 'N/A' ELSE '******' || right(phone, 4) END AS phone_masked
FROM profiles
