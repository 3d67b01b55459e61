"""tillroll: turn a dirty retail transaction log into a trusted table and KPIs on Spark."""

__version__ = "0.1.0"
