"""Input data quality checks and audits of records excluded from the discount calculation."""
