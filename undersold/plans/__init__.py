"""The main pipeline: compute discounts from raw sales, index responses and postcode pages."""
