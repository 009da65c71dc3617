"""DuckDB reference SQL for the ``exports`` queries that have a SQL equivalent."""

from alarmsieve.functions.csv_text import MISSING_TOKENS

CSV_ROUND_TRIP = f"""
SELECT * REPLACE (if(tool IN {MISSING_TOKENS}, NULL, tool) AS tool,
                  if(ecosystem IN {MISSING_TOKENS}, NULL, ecosystem) AS ecosystem)
FROM training_data
"""
