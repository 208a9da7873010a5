-- Survey numeric gaps filled with each column's most frequent value.
WITH t AS (SELECT * FROM survey_responses) SELECT coalesce("response_id", (SELECT "response_id" FROM t WHERE "response_id" IS NOT NULL GROUP BY "response_id" ORDER BY count(*) DESC, "response_id" ASC LIMIT 1)) AS "response_id", "submitted_at", "store_code", "language", "age_band", coalesce("q_satisfaction", (SELECT "q_satisfaction" FROM t WHERE "q_satisfaction" IS NOT NULL GROUP BY "q_satisfaction" ORDER BY count(*) DESC, "q_satisfaction" ASC LIMIT 1)) AS "q_satisfaction", coalesce("q_recommend", (SELECT "q_recommend" FROM t WHERE "q_recommend" IS NOT NULL GROUP BY "q_recommend" ORDER BY count(*) DESC, "q_recommend" ASC LIMIT 1)) AS "q_recommend", coalesce("q_value", (SELECT "q_value" FROM t WHERE "q_value" IS NOT NULL GROUP BY "q_value" ORDER BY count(*) DESC, "q_value" ASC LIMIT 1)) AS "q_value", coalesce("q_staff", (SELECT "q_staff" FROM t WHERE "q_staff" IS NOT NULL GROUP BY "q_staff" ORDER BY count(*) DESC, "q_staff" ASC LIMIT 1)) AS "q_staff", coalesce("visit_count", (SELECT "visit_count" FROM t WHERE "visit_count" IS NOT NULL GROUP BY "visit_count" ORDER BY count(*) DESC, "visit_count" ASC LIMIT 1)) AS "visit_count", "would_return", "comment" FROM t
