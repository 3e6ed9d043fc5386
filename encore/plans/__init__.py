"""End-to-end jobs and the runners that execute them over a folder of tables.

Each ``run_*`` function takes ``(spark, data_dir)`` where ``data_dir`` holds the
project's tables as ``<table>.parquet``, and returns the job's result DataFrame.
Jobs that write never touch ``data_dir``: they copy the stored state they update
into a fresh folder under the session's checkpoint dir first.
"""
