-- uses: study_summaries
SELECT * EXCLUDE (study) FROM study_summaries WHERE study = 'market'
