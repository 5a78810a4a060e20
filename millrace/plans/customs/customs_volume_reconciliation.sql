-- uses: study_volume_checks
SELECT * EXCLUDE (study, hoja) FROM study_volume_checks WHERE study = 'market'
