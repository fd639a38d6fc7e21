"""End-to-end jobs of ``(spark, base_dir)``: read the tables of one folder, return a DataFrame.

Jobs that write (tables, CSV and GeoJSON exports, outboxes, stream sinks) place their
output in a new folder under the session's ``spark.checkpoint.dir``.
"""
