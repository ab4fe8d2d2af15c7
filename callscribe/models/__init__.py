"""Speech-recognizer specs, backends and the per-worker model cache."""
