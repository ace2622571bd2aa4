"""A collection of product documents whose schema varies by product type."""
