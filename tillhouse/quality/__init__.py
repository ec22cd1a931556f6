"""Data quality checks and reports for the sources and the warehouse. None of them affects load behaviour."""
