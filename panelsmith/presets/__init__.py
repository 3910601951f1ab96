"""Column definitions, data quality rules, cleaning recipes and star schema for daily health reports by place."""
