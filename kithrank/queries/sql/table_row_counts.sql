SELECT tbl, cnt FROM database_bulk_load
