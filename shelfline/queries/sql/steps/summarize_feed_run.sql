-- uses: file_outcomes
FROM file_outcomes
