"""Type casting, imputation, cleaning and reporting for a raw sales export."""
