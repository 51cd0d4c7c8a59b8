"""End-to-end jobs over a folder of input tables.

Every public job takes ``(spark, base_dir)``: ``base_dir`` holds one Parquet
dataset per input table (``pm_xml_rows``, ``topology``, ...). Jobs return a
lazy DataFrame; those that persist tables have a separate ``write_*`` or
``run_*`` function that takes the output location explicitly.
"""
