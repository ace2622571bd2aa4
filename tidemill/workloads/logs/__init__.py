"""Parsing and reporting for sensor logs and web server access logs."""
