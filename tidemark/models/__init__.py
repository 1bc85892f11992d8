"""Models fitted to balance history: forecasts, wallet segments, withdrawal risk and anomalies."""
