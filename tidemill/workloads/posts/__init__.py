"""Engagement metrics (likes and comments) for social media posts."""
