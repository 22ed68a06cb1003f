"""Record linkage for address variants that exact matching treats as separate homes."""
