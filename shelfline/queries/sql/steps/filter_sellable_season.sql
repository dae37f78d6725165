FROM tickets WHERE NOT list_contains(['NSTOCK', 'DISCO', 'SO', ''], upper(rtrim(of1, ' ')))
