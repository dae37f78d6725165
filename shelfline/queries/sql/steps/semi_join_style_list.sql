-- uses: requested_codes
FROM tickets WHERE upper(rtrim(style, ' ')) IN (FROM requested_codes)
