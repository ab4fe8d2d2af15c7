"""DataFrame operators: transcripts, analytics, audio, copies, corpus bookkeeping."""
