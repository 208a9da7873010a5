-- IQR outlier counts of every numeric column of the raw advertising export.
WITH t AS (SELECT "campaign_id", "day", "channel", "campaign_name", CASE WHEN isnan("spend") THEN NULL ELSE "spend" END AS "spend", "impressions", "link_clicks", "conversions", CASE WHEN isnan("conv_value") THEN NULL ELSE "conv_value" END AS "conv_value", CASE WHEN isnan("budget_cap") THEN NULL ELSE "budget_cap" END AS "budget_cap", "currency", "reported_at" FROM ad_campaign_days),
l AS (
  SELECT 0 AS i, CAST("campaign_id" AS DOUBLE) AS v FROM t WHERE "campaign_id" IS NOT NULL
  UNION ALL SELECT 1 AS i, CAST("spend" AS DOUBLE) AS v FROM t WHERE "spend" IS NOT NULL
  UNION ALL SELECT 2 AS i, CAST("impressions" AS DOUBLE) AS v FROM t WHERE "impressions" IS NOT NULL
  UNION ALL SELECT 3 AS i, CAST("link_clicks" AS DOUBLE) AS v FROM t WHERE "link_clicks" IS NOT NULL
  UNION ALL SELECT 4 AS i, CAST("conversions" AS DOUBLE) AS v FROM t WHERE "conversions" IS NOT NULL
  UNION ALL SELECT 5 AS i, CAST("conv_value" AS DOUBLE) AS v FROM t WHERE "conv_value" IS NOT NULL
  UNION ALL SELECT 6 AS i, CAST("budget_cap" AS DOUBLE) AS v FROM t WHERE "budget_cap" IS NOT NULL
),
nm AS (SELECT * FROM (VALUES (0, 'campaign_id'), (1, 'spend'), (2, 'impressions'), (3, 'link_clicks'), (4, 'conversions'), (5, 'conv_value'), (6, 'budget_cap')) AS nm(i, "column")),
f AS (SELECT i, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY i),
b AS (SELECT i, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM f),
c AS (SELECT l.i, count(*) FILTER (WHERE l.v < b.lower OR l.v > b.upper) AS n FROM l JOIN b USING (i) GROUP BY l.i),
total AS (SELECT count(*) AS rows FROM t)
SELECT nm."column", CAST(coalesce(c.n, 0) AS BIGINT) AS outlier_count,
       round_even((CAST(coalesce(c.n, 0) AS DOUBLE) / total.rows * 100) * 100, 0) / 100 AS outlier_pct, b.lower, b.upper
FROM nm CROSS JOIN total LEFT JOIN b USING (i) LEFT JOIN c USING (i)
