-- Text survey columns, rows unchanged.
SELECT "store_code", "language", "age_band", "comment" FROM survey_responses
