-- uses: study_summaries, study_volume_checks
SELECT * EXCLUDE (study) FROM (FROM study_summaries UNION ALL BY NAME FROM study_volume_checks) WHERE study = 'multi'
