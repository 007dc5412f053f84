"""Models trained on daily bars: forecasting, symbol segmentation, anomaly detection and market regime detection."""
