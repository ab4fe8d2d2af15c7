"""Sources and sinks: audio files, stored tables, exported files, downloads."""
