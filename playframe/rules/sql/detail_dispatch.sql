-- uses: timeline
SELECT type,
       CASE WHEN type IN ('Block', 'Free Throw', 'Foul', 'Jump Ball', 'Rebound', 'Shot', 'Steal', 'Substitution',
                          'Turnover')
            THEN replace(lower(type), ' ', '_') END AS detail,
       count(*) AS row_count
FROM timeline
GROUP BY ALL
