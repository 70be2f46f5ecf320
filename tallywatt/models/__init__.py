"""Models trained on meter readings: thresholds, load shapes, forecasts and estimates."""
