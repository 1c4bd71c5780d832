"""End-to-end jobs: each reads raw tables from a data folder, runs operators and writes
its reports below the session's shared folder (``spark.checkpoint.dir``)."""
