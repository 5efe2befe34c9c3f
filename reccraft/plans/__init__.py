"""Named end-to-end jobs. Each takes ``(spark, data_dir)`` and returns a
DataFrame; jobs that publish tables also take an optional ``out_dir`` and
otherwise write below the session's ``spark.checkpoint.dir``."""
