"""Statistical player models: ratings, forecasts, play styles, rename detection and suspicious-activity scoring."""
