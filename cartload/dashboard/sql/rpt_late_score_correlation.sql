-- uses: rpt_late_by_category
SELECT count(avg_score) AS nb_categories,
    nullif(corr(pct_late, avg_score), 'nan'::DOUBLE) AS correlation,
    if(abs(correlation) > 0.3, if(correlation > 0, 'positive', 'negative'), 'weak') AS verdict
FROM rpt_late_by_category
