"""Structured Streaming utilities that tolerate interruptions, restarts and batch replays."""
