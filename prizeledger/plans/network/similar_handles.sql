SELECT handle_a, handle_b, shared_issues, shared_issues / (issues_a + issues_b - shared_issues) AS similarity
FROM co_finders
WHERE least(issues_a, issues_b) >= 5 AND similarity >= 0.5
