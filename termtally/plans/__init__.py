"""Jobs over the stored tables: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet file per table (``skill_mentions``,
``skill_terms``, ``crawl_pages``, ``job_boards``, ``job_categories``, ``count_files``,
``serving_skills``).  Jobs that write take their output folders from the session's
checkpoint folder or from their arguments.
"""
