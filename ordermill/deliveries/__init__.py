"""Delivery analytics: due times, fulfilment and destinations."""
