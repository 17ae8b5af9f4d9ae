"""Jobs that read inputs, write results and record run metadata.

Functions taking ``(spark, data_dir)`` in these modules are demo queries. Each runs a job on a
directory of tables, writes to new scratch directories, and returns the written output.
"""
