"""Generic topic consumers: resume, replay, preview and decode."""
