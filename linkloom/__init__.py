"""Link-graph analytics on Spark: parse triple dumps, rank pages and report on ranking runs."""

__version__ = "0.1.0"
