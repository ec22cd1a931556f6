"""A Spark retail data warehouse that builds a star schema and marts from raw POS, catalogue, CRM and inventory data."""

__version__ = "0.1.0"
