-- Parsed export rows with NaN metric values turned into NULL.
SELECT source_path, filename, segment, wc,
       CASE WHEN isnan(analytic) THEN NULL ELSE analytic END AS analytic,
       CASE WHEN isnan(tone) THEN NULL ELSE tone END AS tone,
       CASE WHEN isnan(perception) THEN NULL ELSE perception END AS perception,
       CASE WHEN isnan(insight) THEN NULL ELSE insight END AS insight,
       CASE WHEN isnan(cause) THEN NULL ELSE cause END AS cause,
       CASE WHEN isnan(allure) THEN NULL ELSE allure END AS allure,
       CASE WHEN isnan(curiosity) THEN NULL ELSE curiosity END AS curiosity,
       CASE WHEN isnan(prosocial) THEN NULL ELSE prosocial END AS prosocial,
       CASE WHEN isnan(cognition) THEN NULL ELSE cognition END AS cognition,
       CASE WHEN isnan(clout) THEN NULL ELSE clout END AS clout,
       CASE WHEN isnan(social) THEN NULL ELSE social END AS social,
       CASE WHEN isnan(lifestyle) THEN NULL ELSE lifestyle END AS lifestyle,
       CASE WHEN isnan(work) THEN NULL ELSE work END AS work,
       CASE WHEN isnan(space) THEN NULL ELSE space END AS space,
       CASE WHEN isnan(cogproc) THEN NULL ELSE cogproc END AS cogproc,
       CASE WHEN isnan(authentic) THEN NULL ELSE authentic END AS authentic
FROM score_segments
