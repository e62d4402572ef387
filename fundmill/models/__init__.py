"""Models for return factors, index clustering, fund classification and bar anomaly detection."""
