"""Jobs: each reads stored tables from a folder, runs operators, and returns
or writes the result. Functions taking ``(spark, tables_dir)`` are the entry
points a scheduler calls; the ``*_SQL`` constants state the same results in
plain SQL over the tables, used to check the jobs."""
