SELECT * EXCLUDE (is_shown) FROM text_hits WHERE is_shown
