"""Reports on discounts, resales in general and the wider housing market."""
