"""Trip analyses built from the generic operators.

Each module has DataFrame-to-DataFrame functions and ``run_*`` jobs taking
``(spark, data_dir)``, where ``data_dir`` holds the input parquet tables.
"""
