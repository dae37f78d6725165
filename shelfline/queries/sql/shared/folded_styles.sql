-- The product master with its text as the POS compares it.
SELECT *,
    upper(rtrim(style, ' ')) AS code,
    upper(rtrim(description, ' ')) AS folded_description,
    coalesce(upper(rtrim(status_finish, ' ')) = 'N', false) AS active
FROM styles
