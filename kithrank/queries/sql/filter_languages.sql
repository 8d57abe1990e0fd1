SELECT * FROM tweets WHERE lang IN ('ar', 'en', 'fr', 'in', 'pt', 'es', 'tr', 'ja')
