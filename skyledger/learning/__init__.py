"""ML models for imputation, forecasting, city clustering and anomaly detection."""
