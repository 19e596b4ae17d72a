"""Key metric monitoring: time series, anomaly detection, alerting and root cause analysis."""
