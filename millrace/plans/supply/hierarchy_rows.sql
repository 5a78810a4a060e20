-- uses: white_space
SELECT ltrim(trim(matnr, (FROM white_space)), '0') AS matnr_norm,
       nullif(trim(COLUMNS('^n([2-5])$'), (FROM white_space)), '') AS 'nivel_\1'
FROM zrc
WHERE matnr IS NOT NULL
