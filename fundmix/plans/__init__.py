"""Batch jobs that read deliveries or positions and publish or maintain stored tables."""
