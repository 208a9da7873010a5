-- Complete rows of the advertising export.
SELECT * FROM ad_campaign_days WHERE "campaign_id" IS NOT NULL AND "day" IS NOT NULL AND "channel" IS NOT NULL AND "campaign_name" IS NOT NULL AND "spend" IS NOT NULL AND NOT isnan("spend") AND "impressions" IS NOT NULL AND "link_clicks" IS NOT NULL AND "conversions" IS NOT NULL AND "conv_value" IS NOT NULL AND NOT isnan("conv_value") AND "budget_cap" IS NOT NULL AND NOT isnan("budget_cap") AND "currency" IS NOT NULL AND "reported_at" IS NOT NULL
