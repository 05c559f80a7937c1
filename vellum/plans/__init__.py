"""Jobs: each function takes (spark, tables_dir) and returns a DataFrame.

A job loads the portal tables it needs from ``tables_dir`` (one Parquet file or folder per
table), runs operators from ``vellum.operators`` and, where its purpose is to produce a
stored state or report, writes it under the session's work folder.
"""
