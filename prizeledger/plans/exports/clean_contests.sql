SELECT contestid, title, sponsor, details, start_time, end_time, amount, repo, findingsrepo, hide, league
FROM listed
