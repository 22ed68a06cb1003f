"""Incremental updates to the stored register, index and discounts from monthly changes."""
