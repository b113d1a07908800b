-- Every score row with the first reason it is unusable, or NULL.
SELECT source_path, filename, segment, wc,
       CASE WHEN filename IS NULL OR trim(filename) = '' THEN 'no_filename'
            WHEN wc IS NULL THEN 'no_wc'
            WHEN wc < 0 THEN 'negative_wc'
            WHEN NOT ((analytic IS NOT NULL AND NOT isnan(analytic)) OR (tone IS NOT NULL AND NOT isnan(tone)) OR (perception IS NOT NULL AND NOT isnan(perception)) OR (insight IS NOT NULL AND NOT isnan(insight)) OR (cause IS NOT NULL AND NOT isnan(cause)) OR (allure IS NOT NULL AND NOT isnan(allure)) OR (curiosity IS NOT NULL AND NOT isnan(curiosity)) OR (prosocial IS NOT NULL AND NOT isnan(prosocial)) OR (cognition IS NOT NULL AND NOT isnan(cognition)) OR (clout IS NOT NULL AND NOT isnan(clout)) OR (social IS NOT NULL AND NOT isnan(social)) OR (lifestyle IS NOT NULL AND NOT isnan(lifestyle)) OR (work IS NOT NULL AND NOT isnan(work)) OR (space IS NOT NULL AND NOT isnan(space)) OR (cogproc IS NOT NULL AND NOT isnan(cogproc)) OR (authentic IS NOT NULL AND NOT isnan(authentic))) THEN 'no_metrics' END AS reason
FROM score_segments
