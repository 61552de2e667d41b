-- uses: survey_od
SELECT * FROM survey_od WHERE goal != 'ALL'
