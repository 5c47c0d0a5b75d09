"""Data quality checks on the raw sources before modelling and on the warehouse after a build."""
