"""End-to-end jobs: each reads its tables from a directory and returns a DataFrame.

A table directory holds one Parquet table per name (``flow_records.parquet``,
``capture_lines.parquet``, ``live_lines.parquet``, ``port_lines.parquet``). Jobs that
write tables put them below the session's checkpoint folder.
"""
