"""Reports on the feed, serving tables, accounts, hashtags and request log."""
