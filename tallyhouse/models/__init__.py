"""Models fitted to offence counts: forecasts, segments, peer groups and risk scores."""
