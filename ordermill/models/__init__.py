"""Lightweight models trained on order history to predict cancellation risk, ratings and revenue."""
