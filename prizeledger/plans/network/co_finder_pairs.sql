SELECT * FROM co_finders WHERE shared_issues >= 3
