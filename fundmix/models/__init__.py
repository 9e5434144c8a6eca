"""Allocation models: style clustering, classification, type imputation, forecasting, anomaly and successor detection."""
