SELECT contestid, pool::DOUBLE AS prize_pool_usd, slug AS repo_slug FROM listed
