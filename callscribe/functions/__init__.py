"""Per-row helpers run inside Spark tasks: WAV coding, resampling, text normalization."""
