"""End-to-end jobs: forecasting, the daily run and table maintenance."""
