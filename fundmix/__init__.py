"""Asset allocation of investment funds from their monthly portfolio disclosures, on Spark."""

__version__ = "0.1.0"
