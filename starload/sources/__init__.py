"""Reading and writing: source and catalog tables, files, JDBC, partitions, the
checkpoint store and the star tables."""
