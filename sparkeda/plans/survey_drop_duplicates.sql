-- Each distinct survey row once.
SELECT DISTINCT * FROM survey_responses
