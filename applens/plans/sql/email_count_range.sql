{applicant_rows}
SELECT min(QTDEMAIL) AS min_value, max(QTDEMAIL) AS max_value FROM clean
