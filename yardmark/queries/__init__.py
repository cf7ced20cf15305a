"""Job entry points: ``query(spark, data_dir)`` runs a job on a data directory and returns its result.

The data directory is read-only and contains ``<table>.parquet`` for the inputs declared in
``yardmark.schemas``. Jobs that write output use a new store in the session's shared directory and
return the data read back from it. To reuse a warehouse across jobs, call ``yardmark.plans`` and
``yardmark.streaming`` directly, or use the CLI.
"""
