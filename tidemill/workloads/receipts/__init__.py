"""Streaming point-of-sale receipts: items sold, top stores, large receipts and popular items."""
