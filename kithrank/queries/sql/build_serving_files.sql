SELECT tbl AS folder, line FROM lines_of_whole_build
