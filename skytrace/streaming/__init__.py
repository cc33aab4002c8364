"""Structured Streaming jobs: the real-time serving path, windowed alert
and occupancy counts, latest positions, per-aircraft altitude state and
the collector fan-out."""
