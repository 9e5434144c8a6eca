"""Data quality checks that report source data issues that would distort the published allocation."""
