-- uses: rpt_late_by_category
SELECT rank, label, pct_late FROM rpt_late_by_category WHERE rank <= 15
