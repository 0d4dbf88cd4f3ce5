-- uses: skill_mentions
SELECT role_family, skill, count(*) AS mentions FROM skill_mentions GROUP BY ALL
