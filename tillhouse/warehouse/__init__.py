"""The snowflake schema: one staging table, six dimensions and the sales fact table."""
