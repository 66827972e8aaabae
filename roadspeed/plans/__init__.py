"""Jobs and reports over the feed's tables, each a function of (spark, tables_dir).

``tables_dir`` is the folder holding the feed's Parquet tables
(``feed_messages.parquet``, ``archive_lines.parquet`` and so on).
"""
