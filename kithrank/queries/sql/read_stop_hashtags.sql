SELECT DISTINCT hashtag FROM stop_entries
